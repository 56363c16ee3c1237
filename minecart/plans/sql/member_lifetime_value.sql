WITH cur AS (
  SELECT trade_id, member_id, goods_id, qty, unit_price, coupon_amount, pay_amount, lower(trim(status)) AS status,
         ship_city, created_at, updated_at, lsn AS last_lsn
  FROM (SELECT DISTINCT ON (trade_id) * FROM trades ORDER BY trade_id, lsn DESC)
  WHERE op <> 'D'
),
paid AS (SELECT * FROM cur WHERE status IN ('paid', 'shipped', 'finished'))
SELECT member_id,
       count(*) FILTER (WHERE status IN ('paid', 'shipped', 'finished')) AS n_paid,
       CAST(coalesce(sum(pay_amount) FILTER (WHERE status IN ('paid', 'shipped', 'finished')), 0) AS DECIMAL(22, 2)) AS paid_total,
       count(*) FILTER (WHERE status = 'refunded') AS n_refunded,
       CAST(coalesce(sum(pay_amount) FILTER (WHERE status = 'refunded'), 0) AS DECIMAL(22, 2)) AS refunded_total
FROM cur GROUP BY member_id HAVING count(pay_amount) > 0
