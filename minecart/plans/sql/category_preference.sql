WITH ev AS (
  SELECT DISTINCT ON (log_id) log_id, member_id, goods_id, lower(trim(action)) AS action,
         event_time, received_at, lower(trim(platform)) AS platform, device_id, stay_ms, extra,
         CAST(timezone('UTC', event_time) AS DATE) AS event_date
  FROM behavior_log
  WHERE event_time >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-06-01 00:00:00+00'
    AND lower(trim(action)) IN ('pv', 'fav', 'cart', 'buy')
)
, c AS (
  SELECT e.member_id, g.category_id, count(*) AS n_events
  FROM ev e JOIN goods g USING (goods_id) GROUP BY ALL),
r AS (
  SELECT *, n_events / sum(n_events) OVER (PARTITION BY member_id) AS share,
         CAST(row_number() OVER (PARTITION BY member_id ORDER BY n_events DESC, category_id) AS INTEGER) AS rank
  FROM c)
SELECT member_id, category_id, rank, n_events, share FROM r WHERE rank <= 3
