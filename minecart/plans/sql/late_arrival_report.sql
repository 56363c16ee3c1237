WITH ev AS (
  SELECT DISTINCT ON (log_id) log_id, member_id, goods_id, lower(trim(action)) AS action,
         event_time, received_at, lower(trim(platform)) AS platform, device_id, stay_ms, extra,
         CAST(timezone('UTC', event_time) AS DATE) AS event_date
  FROM behavior_log
  WHERE event_time >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-06-01 00:00:00+00'
    AND lower(trim(action)) IN ('pv', 'fav', 'cart', 'buy')
)
, d AS (SELECT event_date, epoch_us(received_at) - epoch_us(event_time) AS delay FROM ev)
SELECT event_date, count(*) AS n_events,
       count(*) FILTER (WHERE delay >= 0 AND delay <= 60000000) AS n_1m,
       count(*) FILTER (WHERE delay > 60000000 AND delay <= 3600000000) AS n_1h,
       count(*) FILTER (WHERE delay > 3600000000 AND delay <= 86400000000) AS n_1d,
       count(*) FILTER (WHERE delay > 86400000000) AS n_over,
       count(*) FILTER (WHERE delay < 0) AS n_negative
FROM d GROUP BY event_date
