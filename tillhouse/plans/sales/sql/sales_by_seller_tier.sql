-- Sales per seller tier. The mean is rounded half-to-even in whole cents.
WITH sales AS (
    SELECT * FROM fato_vendas WHERE vl_total IS NOT NULL
), tiers AS (
    SELECT vendedor_sk, total AS total_vendas_vendedor,
           CASE WHEN (rank() OVER (ORDER BY total NULLS LAST) - 1) * 100 <= 33 * (count(total) OVER () - 1)
                THEN 'Baixa Performance'
                WHEN (rank() OVER (ORDER BY total NULLS LAST) - 1) * 100 <= 66 * (count(total) OVER () - 1)
                THEN 'Média Performance' ELSE 'Alta Performance' END AS performance_vendedor
    FROM (SELECT vendedor_sk, sum(vl_total) AS total FROM sales WHERE vendedor_sk IS NOT NULL GROUP BY vendedor_sk)
), sums AS (
    SELECT performance_vendedor, count(*) AS vendas, sum(vl_total) AS total, abs(total * 100)::HUGEINT AS cents,
           count(DISTINCT vendedor_sk) AS vendedores
    FROM sales JOIN tiers USING (vendedor_sk)
    GROUP BY performance_vendedor
)
SELECT performance_vendedor, vendas, total AS vl_total,
       (sign(total) * (cents // vendas + (2 * (cents % vendas) + cents // vendas % 2 > vendas)::INT) * 0.01)::DECIMAL(38, 2)
           AS vl_medio, vendedores
FROM sums
