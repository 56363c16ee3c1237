WITH ev AS (
  SELECT DISTINCT ON (log_id) log_id, member_id, goods_id, lower(trim(action)) AS action,
         event_time, received_at, lower(trim(platform)) AS platform, device_id, stay_ms, extra,
         CAST(timezone('UTC', event_time) AS DATE) AS event_date
  FROM behavior_log
  WHERE event_time >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-06-01 00:00:00+00'
    AND lower(trim(action)) IN ('pv', 'fav', 'cart', 'buy')
)
, daily AS (SELECT member_id, event_date, count(*) AS n FROM ev GROUP BY ALL),
per AS (
  SELECT member_id, count(*) AS n_events,
         count(*) FILTER (WHERE device_id IS NULL) / count(*) AS no_device_share
  FROM ev GROUP BY member_id)
SELECT p.member_id, p.n_events, (SELECT max(n) FROM daily d WHERE d.member_id = p.member_id) AS max_daily,
       p.no_device_share
FROM per p
WHERE max_daily > 1000 OR (p.n_events >= 500 AND p.no_device_share >= 0.9)
