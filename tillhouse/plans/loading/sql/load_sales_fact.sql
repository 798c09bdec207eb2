-- The facts appended against the stored dimensions.
WITH sales AS (
    SELECT DISTINCT ON (cod_venda) * FROM stg_vendas ORDER BY cod_venda, dt_carga DESC
), current_cliente AS (
    SELECT cod_cliente, max(cliente_sk) AS cliente_sk FROM dim_cliente WHERE ativo GROUP BY cod_cliente
), current_produto AS (
    SELECT cod_produto, max(produto_sk) AS produto_sk FROM dim_produto WHERE ativo GROUP BY cod_produto
), current_vendedor AS (
    SELECT cod_vendedor, max(vendedor_sk) AS vendedor_sk FROM dim_vendedor WHERE ativo GROUP BY cod_vendedor
)
SELECT (SELECT coalesce(max(fato_id), 0) FROM fato_vendas)
           + row_number() OVER (ORDER BY dt_carga, date_trunc('month', dt_venda), cod_venda) AS fato_id,
       strftime(dt_venda, '%Y%m%d')::INT AS data_sk, cliente_sk, produto_sk, vendedor_sk, qtde, valor_unitario,
       (qtde * valor_unitario::DECIMAL(28, 2))::DECIMAL(29, 2) AS vl_total, cod_venda AS cod_venda_origem
FROM sales
JOIN current_cliente USING (cod_cliente)
JOIN current_produto USING (cod_produto)
JOIN current_vendedor USING (cod_vendedor)
WHERE qtde IS NOT NULL AND valor_unitario IS NOT NULL AND year(dt_venda) BETWEEN 2000 AND 2050
  AND cod_venda NOT IN (SELECT cod_venda_origem FROM fato_vendas)
