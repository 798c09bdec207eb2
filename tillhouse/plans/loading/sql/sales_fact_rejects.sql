-- The unloaded sales that break a rule, with the first rule they break.
WITH sales AS (
    SELECT DISTINCT ON (cod_venda) * FROM stg_vendas ORDER BY cod_venda, dt_carga DESC
), current_cliente AS (
    SELECT cod_cliente, max(cliente_sk) AS cliente_sk FROM dim_cliente WHERE ativo GROUP BY cod_cliente
), current_produto AS (
    SELECT cod_produto, max(produto_sk) AS produto_sk FROM dim_produto WHERE ativo GROUP BY cod_produto
), current_vendedor AS (
    SELECT cod_vendedor, max(vendedor_sk) AS vendedor_sk FROM dim_vendedor WHERE ativo GROUP BY cod_vendedor
)
SELECT cod_venda, cod_cliente, cod_produto, cod_vendedor, dt_venda, qtde, valor_unitario, source_file,
       CASE WHEN cliente_sk IS NULL THEN 'CLIENTE_DESCONHECIDO'
            WHEN produto_sk IS NULL THEN 'PRODUTO_DESCONHECIDO'
            WHEN vendedor_sk IS NULL THEN 'VENDEDOR_DESCONHECIDO'
            WHEN year(dt_venda) NOT BETWEEN 2000 AND 2050 THEN 'DATA_FORA_DO_CALENDARIO'
            WHEN qtde IS NULL THEN 'QTDE_NULA'
            WHEN valor_unitario IS NULL THEN 'VALOR_NULO' END AS motivo
FROM sales
LEFT JOIN current_cliente USING (cod_cliente)
LEFT JOIN current_produto USING (cod_produto)
LEFT JOIN current_vendedor USING (cod_vendedor)
WHERE motivo IS NOT NULL AND cod_venda NOT IN (SELECT cod_venda_origem FROM fato_vendas)
