-- Sales per customer tier. The mean is rounded half-to-even in whole cents.
WITH sales AS (
    SELECT * FROM fato_vendas WHERE vl_total IS NOT NULL
), tiers AS (
    SELECT cliente_sk, total AS total_vendas_cliente,
           CASE WHEN (rank() OVER (ORDER BY total NULLS LAST) - 1) * 100 <= 20 * (count(total) OVER () - 1)
                THEN 'Bronze'
                WHEN (rank() OVER (ORDER BY total NULLS LAST) - 1) * 100 <= 80 * (count(total) OVER () - 1)
                THEN 'Prata' ELSE 'Ouro' END AS categoria_cliente
    FROM (SELECT cliente_sk, sum(vl_total) AS total FROM sales WHERE cliente_sk IS NOT NULL GROUP BY cliente_sk)
), sums AS (
    SELECT categoria_cliente, count(*) AS vendas, sum(vl_total) AS total, abs(total * 100)::HUGEINT AS cents,
           count(DISTINCT cliente_sk) AS clientes
    FROM sales JOIN tiers USING (cliente_sk)
    GROUP BY categoria_cliente
)
SELECT categoria_cliente, vendas, total AS vl_total,
       (sign(total) * (cents // vendas + (2 * (cents % vendas) + cents // vendas % 2 > vendas)::INT) * 0.01)::DECIMAL(38, 2)
           AS vl_medio, clientes
FROM sums
