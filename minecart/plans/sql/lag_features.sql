WITH ev AS (
  SELECT DISTINCT ON (log_id) log_id, member_id, goods_id, lower(trim(action)) AS action,
         event_time, received_at, lower(trim(platform)) AS platform, device_id, stay_ms, extra,
         CAST(timezone('UTC', event_time) AS DATE) AS event_date
  FROM behavior_log
  WHERE event_time >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-06-01 00:00:00+00'
    AND lower(trim(action)) IN ('pv', 'fav', 'cart', 'buy')
)
, d AS (SELECT goods_id, event_date AS day, count(*) AS pv FROM ev WHERE action = 'pv' GROUP BY ALL)
SELECT a.goods_id, a.day, a.pv,
  CASE WHEN a.day - 1 >= DATE '2026-03-01' THEN coalesce((SELECT b.pv FROM d b WHERE b.goods_id = a.goods_id AND b.day = a.day - 1), 0) END AS lag1,
  CASE WHEN a.day - 7 >= DATE '2026-03-01' THEN coalesce((SELECT b.pv FROM d b WHERE b.goods_id = a.goods_id AND b.day = a.day - 7), 0) END AS lag7,
  CASE WHEN a.day - 7 >= DATE '2026-03-01' THEN coalesce((SELECT sum(b.pv) FROM d b WHERE b.goods_id = a.goods_id AND b.day BETWEEN a.day - 7 AND a.day - 1), 0) / 7.0 END AS mean7
FROM d a
