-- Units and revenue under four price changes, at each product's bounded elasticity.
WITH prices AS (
    SELECT cod_produto, sum(qtde) AS units, sum(qtde * valor_unitario::DECIMAL(28, 2)) AS revenue,
           ln(valor_unitario::DOUBLE) AS x, ln(sum(qtde) / count(DISTINCT data_sk)) AS y
    FROM fato_vendas JOIN dim_produto USING (produto_sk)
    WHERE qtde > 0 AND valor_unitario > 0
      AND CASE WHEN data_sk BETWEEN 20000101 AND 20501231 THEN try_strptime(data_sk::VARCHAR, '%Y%m%d')::DATE END NOTNULL
    GROUP BY cod_produto, valor_unitario
), products AS (
    SELECT cod_produto, if(regr_slope(y, x) > -0.000001, 0, greatest(regr_slope(y, x), -5)) AS elasticidade,
           sum(units)::BIGINT AS unidades_base, sum(revenue) AS receita_base
    FROM prices GROUP BY cod_produto HAVING count(*) >= 3
)
SELECT cod_produto, variacao, elasticidade, unidades_base, receita_base,
       unidades_base * pow(1 + variacao / 100, elasticidade) AS unidades_projetadas,
       receita_base * pow(1 + variacao / 100, 1 + elasticidade) AS receita_projetada
FROM (SELECT *, unnest([-10, -5, 5, 10]) AS variacao FROM products)
