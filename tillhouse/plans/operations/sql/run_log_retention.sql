-- The entries that thirty days of retention keep.
SELECT * FROM etl_log WHERE start_time IS NULL OR start_time >= TIMESTAMP '2024-06-01 02:00:00'
