-- Sales per region and category.
SELECT regiao AS regiao_vendedor, categoria, sum(vl_total) AS vendas_totais, coalesce(sum(qtde), 0)::BIGINT AS qtd_total,
       count(DISTINCT cod_produto) AS produtos_distintos, count(DISTINCT vendedor_sk) AS vendedores_ativos
FROM fato_vendas JOIN dim_vendedor USING (vendedor_sk) JOIN dim_produto USING (produto_sk)
WHERE vl_total IS NOT NULL AND regiao IS NOT NULL AND categoria IS NOT NULL
GROUP BY regiao, categoria
