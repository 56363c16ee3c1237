WITH ev AS (
  SELECT DISTINCT ON (log_id) log_id, goods_id, lower(trim(action)) AS action, event_time
  FROM behavior_log
  WHERE event_time >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-06-01 00:00:00+00'
    AND lower(trim(action)) IN ('pv', 'fav', 'cart', 'buy')
    AND epoch_us(received_at) - epoch_us(event_time) <= 7200000000
)
SELECT date_trunc('hour', event_time) AS window_start, goods_id, count(*) AS n_pv
FROM ev WHERE action = 'pv'
GROUP BY 1, 2
