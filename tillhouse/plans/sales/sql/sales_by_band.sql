-- Sales per value band. The mean is rounded half-to-even in whole cents.
WITH sales AS (
    SELECT * FROM fato_vendas WHERE vl_total IS NOT NULL
), banded AS (
    SELECT *,
           CASE WHEN (rank() OVER (ORDER BY vl_total NULLS LAST) - 1) * 100 <= 25 * (count(vl_total) OVER () - 1)
                THEN 'Low'
                WHEN (rank() OVER (ORDER BY vl_total NULLS LAST) - 1) * 100 <= 75 * (count(vl_total) OVER () - 1)
                THEN 'Medium' ELSE 'High' END AS faixa_venda
    FROM sales
), sums AS (
    SELECT faixa_venda, count(*) AS vendas, sum(vl_total) AS total, abs(total * 100)::HUGEINT AS cents,
           coalesce(sum(qtde), 0)::BIGINT AS qtde
    FROM banded
    GROUP BY faixa_venda
)
SELECT faixa_venda, vendas, total AS vl_total,
       (sign(total) * (cents // vendas + (2 * (cents % vendas) + cents // vendas % 2 > vendas)::INT) * 0.01)::DECIMAL(38, 2)
           AS vl_medio, qtde
FROM sums
