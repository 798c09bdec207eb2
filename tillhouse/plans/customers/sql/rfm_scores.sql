-- Quintile scores. The quantile p lies below a value if more than p * (n - 1) values do.
WITH purchases AS (
    SELECT *, CASE WHEN data_sk BETWEEN 20000101 AND 20501231
                   THEN try_strptime(data_sk::VARCHAR, '%Y%m%d')::DATE END AS dt_venda,
           data_sk // 100 AS ano_mes
    FROM fato_vendas
    WHERE vl_total > 0 AND dt_venda IS NOT NULL
), customers AS (
    SELECT cod_cliente, (DATE '2024-06-01' - max(dt_venda))::INT AS recencia, count(DISTINCT dt_venda) AS frequencia,
           sum(vl_total) AS valor
    FROM purchases JOIN dim_cliente USING (cliente_sk)
    WHERE dt_venda < DATE '2024-06-01'
    GROUP BY cod_cliente
), ranked AS (
    SELECT *, count(*) OVER () - 1 AS last, rank() OVER (ORDER BY recencia) - 1 AS r,
           rank() OVER (ORDER BY frequencia) - 1 AS f, rank() OVER (ORDER BY valor) - 1 AS m
    FROM customers
)
SELECT cod_cliente, recencia, frequencia, valor,
       5 - ((r * 5 > 1 * last)::INT + (r * 5 > 2 * last)::INT + (r * 5 > 3 * last)::INT + (r * 5 > 4 * last)::INT) AS nota_r,
       1 + (f * 5 > 1 * last)::INT + (f * 5 > 2 * last)::INT + (f * 5 > 3 * last)::INT + (f * 5 > 4 * last)::INT AS nota_f,
       1 + (m * 5 > 1 * last)::INT + (m * 5 > 2 * last)::INT + (m * 5 > 3 * last)::INT + (m * 5 > 4 * last)::INT AS nota_m
FROM ranked
