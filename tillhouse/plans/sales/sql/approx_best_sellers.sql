-- Products with at least 0.5% of the sale lines.
SELECT cod_produto, count(*) AS vendas_estimadas, (sum(count(*)) OVER ())::BIGINT AS total_vendas
FROM fato_vendas JOIN dim_produto USING (produto_sk)
WHERE vl_total IS NOT NULL
GROUP BY cod_produto
QUALIFY vendas_estimadas * 200 >= total_vendas
