WITH ev AS (
  SELECT DISTINCT ON (log_id) log_id, member_id, goods_id, lower(trim(action)) AS action, event_time
  FROM behavior_log
  WHERE event_time >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-06-01 00:00:00+00'
    AND lower(trim(action)) IN ('pv', 'fav', 'cart', 'buy')
)
, v AS (
  SELECT e.goods_id, g.category_id, count(DISTINCT e.member_id) AS n_members
  FROM ev e JOIN goods g USING (goods_id)
  WHERE e.action = 'pv' AND e.event_time >= TIMESTAMPTZ '2026-05-25 00:00:00+00' GROUP BY ALL
)
SELECT category_id, rank, goods_id, n_members FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY category_id ORDER BY n_members DESC, goods_id) AS INTEGER) AS rank FROM v)
WHERE rank <= 20
