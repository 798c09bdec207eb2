-- The ten best products per month and category.
WITH sales AS (
    SELECT *, CASE WHEN data_sk BETWEEN 20000101 AND 20501231
                   THEN try_strptime(data_sk::VARCHAR, '%Y%m%d')::DATE END AS dt_venda,
           data_sk // 100 AS ano_mes
    FROM fato_vendas
    WHERE vl_total IS NOT NULL AND dt_venda IS NOT NULL
)
SELECT ano_mes, categoria,
       row_number() OVER (PARTITION BY ano_mes, categoria ORDER BY sum(vl_total) DESC, cod_produto)::INT AS posicao,
       cod_produto, sum(vl_total) AS receita, coalesce(sum(qtde), 0)::BIGINT AS unidades
FROM sales JOIN dim_produto USING (produto_sk)
WHERE categoria IS NOT NULL
GROUP BY ano_mes, categoria, cod_produto
QUALIFY posicao <= 10
