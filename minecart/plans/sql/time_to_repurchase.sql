WITH last AS (SELECT DISTINCT ON (trade_id) * FROM trades ORDER BY trade_id, lsn DESC),
bought AS (
  SELECT category_id, created_at,
         lead(created_at) OVER (PARTITION BY member_id, category_id ORDER BY created_at, trade_id) AS next
  FROM last JOIN goods USING (goods_id)
  WHERE op <> 'D' AND lower(trim(status)) IN ('paid', 'shipped', 'finished') AND created_at < TIMESTAMPTZ '2026-06-01 00:00:00+00'
),
waits AS (
  SELECT category_id, next IS NOT NULL AS ended,
         CAST((epoch_us(coalesce(next, TIMESTAMPTZ '2026-06-01 00:00:00+00')) - epoch_us(created_at)) // 86400000000 AS INTEGER) AS days
  FROM bought
),
lengths AS (SELECT DISTINCT category_id, days FROM waits WHERE ended),
counts AS (
  SELECT l.category_id, l.days, count(*) AS at_risk, count(*) FILTER (WHERE w.ended AND w.days = l.days) AS n_repeat
  FROM lengths l JOIN waits w ON w.category_id = l.category_id AND w.days >= l.days GROUP BY ALL
)
SELECT category_id, days, at_risk, n_repeat,
       product(1 - n_repeat / at_risk) OVER (PARTITION BY category_id ORDER BY days) AS still_waiting
FROM counts
