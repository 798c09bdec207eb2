-- The summary computed afresh over stored and new sales.
WITH sales AS (
    SELECT *, CASE WHEN data_sk BETWEEN 20000101 AND 20501231
                   THEN try_strptime(data_sk::VARCHAR, '%Y%m%d')::DATE END AS dt_venda,
           data_sk // 100 AS ano_mes
    FROM fato_vendas
    WHERE vl_total IS NOT NULL AND dt_venda IS NOT NULL
), current_cliente AS (
    SELECT cod_cliente, max(cliente_sk) AS cliente_sk FROM dim_cliente WHERE ativo GROUP BY cod_cliente
), current_produto AS (
    SELECT cod_produto, max(produto_sk) AS produto_sk FROM dim_produto WHERE ativo GROUP BY cod_produto
), current_vendedor AS (
    SELECT cod_vendedor, max(vendedor_sk) AS vendedor_sk FROM dim_vendedor WHERE ativo GROUP BY cod_vendedor
), added AS (
    SELECT strftime(dt_venda, '%Y%m')::INT, cod_produto, (qtde * valor_unitario::DECIMAL(28, 2))::DECIMAL(29, 2), qtde
    FROM (SELECT DISTINCT ON (cod_venda) * FROM stg_vendas ORDER BY cod_venda, dt_carga DESC)
    JOIN current_cliente USING (cod_cliente)
    JOIN current_produto USING (cod_produto)
    JOIN current_vendedor USING (cod_vendedor)
    WHERE qtde IS NOT NULL AND valor_unitario IS NOT NULL AND year(dt_venda) BETWEEN 2000 AND 2050
      AND cod_venda NOT IN (SELECT cod_venda_origem FROM fato_vendas)
)
SELECT ano_mes, cod_produto, count(*) AS vendas, sum(vl_total) AS vendas_totais, coalesce(sum(qtde), 0)::BIGINT AS qtd_total
FROM (SELECT ano_mes, cod_produto, vl_total, qtde FROM sales JOIN dim_produto USING (produto_sk) UNION ALL FROM added)
GROUP BY ano_mes, cod_produto
