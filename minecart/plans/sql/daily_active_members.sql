WITH ev AS (
  SELECT DISTINCT ON (log_id) log_id, member_id, goods_id, lower(trim(action)) AS action,
         event_time, received_at, lower(trim(platform)) AS platform, device_id, stay_ms, extra,
         CAST(timezone('UTC', event_time) AS DATE) AS event_date
  FROM behavior_log
  WHERE event_time >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-06-01 00:00:00+00'
    AND lower(trim(action)) IN ('pv', 'fav', 'cart', 'buy')
)
SELECT event_date, platform, count(DISTINCT member_id) AS n_members FROM ev GROUP BY ALL
UNION ALL
SELECT event_date, 'all' AS platform, count(DISTINCT member_id) AS n_members FROM ev GROUP BY ALL
