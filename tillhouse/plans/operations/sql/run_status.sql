-- Each run with its duration and alert.
SELECT * EXCLUDE (error_message),
       date_diff('minute', start_time, coalesce(end_time, TIMESTAMP '2024-07-01 02:00:00')) AS duration_minutes,
       CASE WHEN status = 'RUNNING' AND date_diff('minute', start_time, TIMESTAMP '2024-07-01 02:00:00') > 60
            THEN 'ALERT - Long Running' ELSE status END AS status_alert
FROM etl_log
