WITH ev AS (
  SELECT DISTINCT ON (log_id) log_id, member_id, goods_id, lower(trim(action)) AS action, event_time
  FROM behavior_log
  WHERE event_time >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-06-01 00:00:00+00'
    AND lower(trim(action)) IN ('pv', 'fav', 'cart', 'buy')
)
, last AS (SELECT member_id, goods_id, max(event_time) AS t FROM ev GROUP BY ALL),
r AS (
  SELECT s.sample_id, s.label,
         coalesce(1.0 / (1.0 + (epoch_us(TIMESTAMPTZ '2026-06-01 00:00:00+00') - epoch_us(l.t)) / 3600000000.0), 0.0) AS s
  FROM samples s LEFT JOIN last l USING (member_id, goods_id) WHERE s.split = 'train' AND s.label IS NOT NULL
)
, t AS (SELECT DISTINCT s AS threshold FROM r),
c AS (
  SELECT threshold, count(*) FILTER (WHERE r.s >= threshold AND label = 1) AS tp, count(*) FILTER (WHERE r.s >= threshold AND label = 0) AS fp,
         (SELECT count(*) FROM r WHERE label = 1) AS P
  FROM t, r GROUP BY threshold
),
f AS (SELECT threshold, 2 * tp / (tp + fp + P) AS f1, tp / (tp + fp) AS precision, tp / P AS recall FROM c)
SELECT threshold, f1, precision, recall FROM f ORDER BY f1 DESC, threshold DESC LIMIT 1
