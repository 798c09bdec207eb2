-- Sellers by revenue. A value is at most the quantile p if at most p * (n - 1) values lie below it.
WITH sales AS (
    SELECT * FROM fato_vendas WHERE vl_total IS NOT NULL
)
SELECT vendedor_sk, total AS total_vendas_vendedor,
       CASE WHEN (rank() OVER (ORDER BY total NULLS LAST) - 1) * 100 <= 33 * (count(total) OVER () - 1)
            THEN 'Baixa Performance'
            WHEN (rank() OVER (ORDER BY total NULLS LAST) - 1) * 100 <= 66 * (count(total) OVER () - 1)
            THEN 'Média Performance' ELSE 'Alta Performance' END AS performance_vendedor
FROM (SELECT vendedor_sk, sum(vl_total) AS total FROM sales WHERE vendedor_sk IS NOT NULL GROUP BY vendedor_sk)
