-- Customers by revenue. A value is at most the quantile p if at most p * (n - 1) values lie below it.
WITH sales AS (
    SELECT * FROM fato_vendas WHERE vl_total IS NOT NULL
)
SELECT cliente_sk, total AS total_vendas_cliente,
       CASE WHEN (rank() OVER (ORDER BY total NULLS LAST) - 1) * 100 <= 20 * (count(total) OVER () - 1)
            THEN 'Bronze'
            WHEN (rank() OVER (ORDER BY total NULLS LAST) - 1) * 100 <= 80 * (count(total) OVER () - 1)
            THEN 'Prata' ELSE 'Ouro' END AS categoria_cliente
FROM (SELECT cliente_sk, sum(vl_total) AS total FROM sales WHERE cliente_sk IS NOT NULL GROUP BY cliente_sk)
