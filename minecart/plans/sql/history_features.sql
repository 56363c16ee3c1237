WITH cur AS (
  SELECT trade_id, member_id, goods_id, qty, unit_price, coupon_amount, pay_amount, lower(trim(status)) AS status,
         ship_city, created_at, updated_at, lsn AS last_lsn
  FROM (SELECT DISTINCT ON (trade_id) * FROM trades ORDER BY trade_id, lsn DESC)
  WHERE op <> 'D'
),
paid AS (SELECT * FROM cur WHERE status IN ('paid', 'shipped', 'finished'))
SELECT member_id,
       CAST(DATE '2026-05-18' - CAST(timezone('UTC', max(created_at)) AS DATE) AS INTEGER) AS recency_days,
       count(*) AS n_trades, CAST(coalesce(sum(pay_amount), 0) AS DECIMAL(22, 2)) AS total_pay
FROM cur WHERE created_at < TIMESTAMPTZ '2026-05-18 00:00:00+00' GROUP BY member_id
