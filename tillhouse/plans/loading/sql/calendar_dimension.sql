-- Every day of 2000-2050 with its number of facts.
WITH dim_tempo AS (
    SELECT strftime(day, '%Y%m%d')::INT AS data_sk, day::DATE AS day
    FROM generate_series(DATE '2000-01-01', DATE '2050-12-31', INTERVAL 1 DAY) t(day)
)
SELECT data_sk, day AS data_completa, year(day)::SMALLINT AS ano, quarter(day)::TINYINT AS trimestre,
       month(day)::TINYINT AS mes, monthname(day) AS nome_mes, dayofmonth(day)::TINYINT AS dia, dayname(day) AS nome_dia,
       isodow(day) >= 6 AS fim_de_semana, count(fato_id) AS vendas
FROM dim_tempo LEFT JOIN fato_vendas USING (data_sk)
GROUP BY data_sk, day
