-- Revenue, cost and margin per product and per category.
WITH sales AS (
    SELECT categoria, cod_produto, vl_total, qtde * custo_unitario::DECIMAL(28, 2) AS cost
    FROM fato_vendas JOIN dim_produto USING (produto_sk) LEFT JOIN custo_produto USING (produto_sk)
    WHERE vl_total IS NOT NULL
)
SELECT nivel, categoria, cod_produto, count(*) AS vendas, sum(vl_total) AS receita,
       coalesce(sum(vl_total) FILTER (cost NOTNULL), 0) AS receita_com_custo, coalesce(sum(cost), 0) AS custo,
       receita_com_custo - custo AS margem, margem::DOUBLE / nullif(receita_com_custo, 0)::DOUBLE AS taxa_margem
FROM (SELECT 'PRODUTO' AS nivel, * FROM sales UNION ALL SELECT 'CATEGORIA', * REPLACE (NULL AS cod_produto) FROM sales)
GROUP BY nivel, categoria, cod_produto
