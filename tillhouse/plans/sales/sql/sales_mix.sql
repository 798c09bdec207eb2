-- Each category's share of a region's month, and of the whole month.
WITH sales AS (
    SELECT *, CASE WHEN data_sk BETWEEN 20000101 AND 20501231
                   THEN try_strptime(data_sk::VARCHAR, '%Y%m%d')::DATE END AS dt_venda,
           data_sk // 100 AS ano_mes
    FROM fato_vendas
    WHERE vl_total IS NOT NULL AND dt_venda IS NOT NULL
), revenue AS (
    SELECT ano_mes, regiao, categoria, sum(vl_total) AS receita
    FROM sales JOIN dim_vendedor USING (vendedor_sk) JOIN dim_produto USING (produto_sk)
    WHERE regiao IS NOT NULL AND categoria IS NOT NULL
    GROUP BY ALL
)
SELECT ano_mes, regiao, categoria, receita, receita::DOUBLE / nullif(of_region, 0) AS participacao,
       of_category::DOUBLE / nullif(of_month, 0) AS participacao_geral
FROM revenue
JOIN (SELECT ano_mes, regiao, sum(receita) AS of_region FROM revenue GROUP BY ALL) USING (ano_mes, regiao)
JOIN (SELECT ano_mes, categoria, sum(receita) AS of_category FROM revenue GROUP BY ALL) USING (ano_mes, categoria)
JOIN (SELECT ano_mes, sum(receita) AS of_month FROM revenue GROUP BY ALL) USING (ano_mes)
