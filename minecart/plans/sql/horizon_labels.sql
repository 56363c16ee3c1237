WITH cur AS (
  SELECT trade_id, member_id, goods_id, qty, unit_price, coupon_amount, pay_amount, lower(trim(status)) AS status,
         ship_city, created_at, updated_at, lsn AS last_lsn
  FROM (SELECT DISTINCT ON (trade_id) * FROM trades ORDER BY trade_id, lsn DESC)
  WHERE op <> 'D'
),
paid AS (SELECT * FROM cur WHERE status IN ('paid', 'shipped', 'finished'))
, pop AS (
  SELECT DISTINCT member_id FROM behavior_log
  WHERE event_time >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-05-18 00:00:00+00'
    AND lower(trim(action)) IN ('pv', 'fav', 'cart', 'buy')
)
SELECT p.member_id,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM paid t WHERE t.member_id = p.member_id
                  AND t.created_at >= TIMESTAMPTZ '2026-05-18 00:00:00+00'
                  AND t.created_at < TIMESTAMPTZ '2026-05-25 00:00:00+00') THEN 1 ELSE 0 END AS INTEGER) AS label
FROM pop p
