-- Revenue per day and category, with every sale in its latest state.
WITH sales AS (
    SELECT DISTINCT ON (cod_venda) * FROM stg_vendas ORDER BY cod_venda, dt_carga DESC
), products AS (
    SELECT DISTINCT ON (cod_produto) * FROM dim_produto WHERE ativo ORDER BY cod_produto, produto_sk DESC
)
SELECT dt_venda, categoria, count(*) AS vendas, sum(qtde)::BIGINT AS unidades,
       sum((qtde * valor_unitario::DECIMAL(28, 2))::DECIMAL(29, 2)) AS receita
FROM sales LEFT JOIN products USING (cod_produto)
WHERE qtde IS NOT NULL AND valor_unitario IS NOT NULL
GROUP BY dt_venda, categoria
