-- Users per day who viewed, clicked later and purchased later still.
WITH actions AS (
    SELECT user_id, ts::DATE AS dia, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT v.dia, count(DISTINCT v.user_id) AS visitantes, count(DISTINCT c.user_id) AS interessados,
       count(DISTINCT p.user_id) AS compradores, compradores / visitantes AS conversao
FROM (SELECT user_id, dia, min(ts) AS ts FROM actions WHERE event_type = 'view' GROUP BY ALL) v
ASOF LEFT JOIN (FROM actions WHERE event_type = 'click') c ON v.user_id = c.user_id AND v.dia = c.dia AND v.ts < c.ts
ASOF LEFT JOIN (FROM actions WHERE event_type = 'purchase') p ON c.user_id = p.user_id AND c.dia = p.dia AND c.ts < p.ts
GROUP BY v.dia
