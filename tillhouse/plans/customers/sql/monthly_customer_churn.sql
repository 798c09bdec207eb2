-- Customers won, kept and lost per month.
WITH purchases AS (
    SELECT *, CASE WHEN data_sk BETWEEN 20000101 AND 20501231
                   THEN try_strptime(data_sk::VARCHAR, '%Y%m%d')::DATE END AS dt_venda,
           data_sk // 100 AS ano_mes
    FROM fato_vendas
    WHERE vl_total > 0 AND dt_venda IS NOT NULL
), active AS (
    SELECT DISTINCT cod_cliente, date_trunc('month', dt_venda)::TIMESTAMP AS start FROM purchases JOIN dim_cliente USING (cliente_sk)
), expected AS (
    SELECT cod_cliente, start + INTERVAL 1 MONTH AS start FROM active
), counts AS (
    SELECT start,
           (SELECT count(*) FROM active a WHERE a.start = m.start) AS ativos,
           (SELECT count(*) FROM (SELECT min(start) AS start FROM active GROUP BY cod_cliente) a WHERE a.start = m.start) AS novos,
           (SELECT count(*) FROM (FROM expected INTERSECT FROM active) a WHERE a.start = m.start) AS retidos,
           (SELECT count(*) FROM (FROM expected EXCEPT FROM active) a WHERE a.start = m.start) AS perdidos
    FROM (SELECT unnest(generate_series(min(start), max(start), INTERVAL 1 MONTH)) AS start FROM active) m
)
SELECT strftime(start, '%Y%m')::INT AS ano_mes, ativos, novos, retidos, ativos - novos - retidos AS reativados, perdidos,
       perdidos / nullif(lag(ativos) OVER (ORDER BY start), 0) AS taxa_churn
FROM counts
