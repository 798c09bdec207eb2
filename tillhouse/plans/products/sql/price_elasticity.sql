-- The slope of log daily units on log price, per product.
WITH sales AS (
    SELECT *, CASE WHEN data_sk BETWEEN 20000101 AND 20501231
                   THEN try_strptime(data_sk::VARCHAR, '%Y%m%d')::DATE END AS dt_venda,
           data_sk // 100 AS ano_mes
    FROM fato_vendas
    WHERE qtde > 0 AND valor_unitario > 0 AND dt_venda IS NOT NULL
), prices AS (
    SELECT cod_produto, sum(qtde) AS units, ln(valor_unitario::DOUBLE) AS x, ln(sum(qtde) / count(DISTINCT dt_venda)) AS y
    FROM sales JOIN dim_produto USING (produto_sk)
    GROUP BY cod_produto, valor_unitario
)
SELECT cod_produto, count(*) AS precos, sum(units)::BIGINT AS unidades,
       CASE WHEN abs(regr_slope(y, x)) < 0.000001 THEN 0 ELSE regr_slope(y, x) END AS elasticidade
FROM prices
GROUP BY cod_produto
HAVING count(*) >= 3
