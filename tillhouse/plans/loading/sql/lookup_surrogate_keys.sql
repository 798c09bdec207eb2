-- The delivered sales with the current surrogate keys of their codes.
WITH sales AS (
    SELECT DISTINCT ON (cod_venda) * FROM stg_vendas ORDER BY cod_venda, dt_carga DESC
), current_cliente AS (
    SELECT cod_cliente, max(cliente_sk) AS cliente_sk FROM dim_cliente WHERE ativo GROUP BY cod_cliente
), current_produto AS (
    SELECT cod_produto, max(produto_sk) AS produto_sk FROM dim_produto WHERE ativo GROUP BY cod_produto
), current_vendedor AS (
    SELECT cod_vendedor, max(vendedor_sk) AS vendedor_sk FROM dim_vendedor WHERE ativo GROUP BY cod_vendedor
)
SELECT cod_venda, cod_cliente, cod_produto, cod_vendedor, dt_venda, qtde, valor_unitario, cliente_sk, produto_sk, vendedor_sk
FROM sales
LEFT JOIN current_cliente USING (cod_cliente)
LEFT JOIN current_produto USING (cod_produto)
LEFT JOIN current_vendedor USING (cod_vendedor)
