-- Runs in the four hour-long windows that hold each start.
WITH windows AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, start_time) - to_minutes(unnest([0, 15, 30, 45])) AS inicio
    FROM etl_log
    WHERE start_time IS NOT NULL
)
SELECT inicio, inicio + INTERVAL 1 HOUR AS fim, count(*) AS execucoes, count(*) FILTER (status = 'FAILED') AS falhas,
       count(*) FILTER (end_time IS NULL) AS abertas, coalesce(sum(records_processed), 0)::BIGINT AS registros
FROM windows
GROUP BY inicio
