WITH ev AS (
  SELECT DISTINCT ON (log_id) log_id, member_id, goods_id, lower(trim(action)) AS action, event_time
  FROM behavior_log
  WHERE event_time >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-06-01 00:00:00+00'
    AND lower(trim(action)) IN ('pv', 'fav', 'cart', 'buy')
)
, tr AS (SELECT * FROM samples WHERE split = 'train' AND label IS NOT NULL),
a AS (SELECT goods_id, avg(label) AS a FROM tr GROUP BY goods_id),
g AS (SELECT goods_id, count(*) FILTER (WHERE action = 'pv') AS pv, count(*) FILTER (WHERE action = 'buy') AS buy FROM ev GROUP BY goods_id),
pr AS (SELECT sum(buy) / sum(pv) AS prior FROM g),
b AS (SELECT goods_id, (buy + 20 * prior) / (pv + 20) AS b FROM g, pr),
last AS (SELECT member_id, goods_id, max(event_time) AS t FROM ev GROUP BY ALL),
x AS (
  SELECT s.sample_id, a.a, b.b,
         coalesce(1.0 / (1.0 + (epoch_us(TIMESTAMPTZ '2026-06-01 00:00:00+00') - epoch_us(l.t)) / 3600000000.0), 0.0) AS c
  FROM samples s LEFT JOIN a USING (goods_id) LEFT JOIN b USING (goods_id) LEFT JOIN last l USING (member_id, goods_id)
  WHERE s.split = 'test'
)
SELECT sample_id, (coalesce(0.5 * a, 0) + coalesce(0.3 * b, 0) + 0.2 * c)
                  / ((CASE WHEN a IS NOT NULL THEN 0.5 ELSE 0 END) + (CASE WHEN b IS NOT NULL THEN 0.3 ELSE 0 END) + 0.2) AS blended
FROM x
