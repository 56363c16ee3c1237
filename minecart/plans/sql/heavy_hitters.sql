WITH ev AS (
  SELECT DISTINCT ON (log_id) log_id, member_id, goods_id, lower(trim(action)) AS action, event_time
  FROM behavior_log
  WHERE event_time >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-06-01 00:00:00+00'
    AND lower(trim(action)) IN ('pv', 'fav', 'cart', 'buy')
)
, g AS (SELECT goods_id, count(*) AS n_events FROM ev GROUP BY goods_id)
SELECT goods_id, n_events FROM g WHERE n_events >= 0.01 * (SELECT sum(n_events) FROM g)
