-- The log after a run from 01:50 to 02:10.
WITH opened AS (
    FROM etl_log
    UNION ALL
    SELECT coalesce(max(log_id), 0) + 1, 2024070101, 'carga_diaria', TIMESTAMP '2024-07-01 01:50:00', NULL, 'RUNNING', NULL, NULL
    FROM etl_log
)
SELECT log_id, batch_id, package_name, start_time,
       CASE WHEN closes THEN TIMESTAMP '2024-07-01 02:10:00' ELSE end_time END AS end_time,
       CASE WHEN closes THEN 'SUCCESS' ELSE status END AS status,
       CASE WHEN closes THEN (SELECT count(*) FROM fato_vendas) ELSE records_processed END AS records_processed,
       error_message
FROM (SELECT *, batch_id = 2024070101 AND package_name = 'carga_diaria' AND end_time IS NULL AS closes FROM opened)
