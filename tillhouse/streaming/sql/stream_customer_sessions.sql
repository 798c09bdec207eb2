-- Each user's events, cut wherever more than 30 minutes pass.
WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE AS after_gap
    FROM (SELECT DISTINCT event_id, user_id, ts, event_type FROM events WHERE user_id NOTNULL AND ts NOTNULL)
)
SELECT user_id, min(ts) AS inicio, max(ts) AS fim, count(*) AS eventos,
       count(*) FILTER (event_type = 'view') AS visualizacoes, count(*) FILTER (event_type = 'purchase') AS compras
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM marked)
GROUP BY user_id, visit
