WITH ev AS (
  SELECT DISTINCT ON (log_id) log_id, member_id, goods_id, lower(trim(action)) AS action,
         event_time, received_at, lower(trim(platform)) AS platform, device_id, stay_ms, extra,
         CAST(timezone('UTC', event_time) AS DATE) AS event_date
  FROM behavior_log
  WHERE event_time >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-06-01 00:00:00+00'
    AND lower(trim(action)) IN ('pv', 'fav', 'cart', 'buy')
)
SELECT event_date,
       count(DISTINCT member_id) FILTER (WHERE action = 'pv') AS pv_members,
       count(DISTINCT member_id) FILTER (WHERE action = 'cart') AS cart_members,
       count(DISTINCT member_id) FILTER (WHERE action = 'buy') AS buy_members,
       CASE WHEN pv_members > 0 THEN cart_members / pv_members END AS cart_rate,
       CASE WHEN pv_members > 0 THEN buy_members / pv_members END AS buy_rate
FROM ev GROUP BY event_date
