-- Outcomes and durations per package and month.
SELECT package_name, strftime(start_time, '%Y%m')::INT AS ano_mes, count(*) AS execucoes,
       count(*) FILTER (status = 'SUCCESS') AS sucessos, count(*) FILTER (status = 'FAILED') AS falhas,
       sucessos / execucoes AS taxa_sucesso, count(*) FILTER (minutes > 60) AS acima_do_limite,
       quantile_cont(minutes, 0.5) AS mediana_minutos, quantile_cont(minutes, 0.95) AS p95_minutos
FROM (SELECT *, CASE WHEN end_time >= start_time THEN date_diff('minute', start_time, end_time) END AS minutes FROM etl_log)
WHERE package_name IS NOT NULL AND start_time IS NOT NULL
GROUP BY package_name, ano_mes
