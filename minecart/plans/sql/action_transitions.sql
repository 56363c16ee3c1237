WITH ev AS (
  SELECT DISTINCT ON (log_id) log_id, member_id, goods_id, lower(trim(action)) AS action,
         event_time, received_at, lower(trim(platform)) AS platform, device_id, stay_ms, extra,
         CAST(timezone('UTC', event_time) AS DATE) AS event_date
  FROM behavior_log
  WHERE event_time >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-06-01 00:00:00+00'
    AND lower(trim(action)) IN ('pv', 'fav', 'cart', 'buy')
)
, o AS (
  SELECT *, lag(event_time) OVER (PARTITION BY member_id ORDER BY event_time, log_id) AS prev
  FROM ev
),
s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(event_time) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY member_id ORDER BY event_time, log_id ROWS UNBOUNDED PRECEDING) AS sno
  FROM o
)
, t AS (
  SELECT lag(action) OVER (PARTITION BY member_id, sno ORDER BY event_time, log_id) AS from_action, action AS to_action
  FROM s
),
c AS (SELECT from_action, to_action, count(*) AS n FROM t WHERE from_action IS NOT NULL GROUP BY ALL)
SELECT from_action, to_action, n, n / sum(n) OVER (PARTITION BY from_action) AS prob FROM c
