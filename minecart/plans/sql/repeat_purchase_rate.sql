WITH cur AS (
  SELECT trade_id, member_id, goods_id, qty, unit_price, coupon_amount, pay_amount, lower(trim(status)) AS status,
         ship_city, created_at, updated_at, lsn AS last_lsn
  FROM (SELECT DISTINCT ON (trade_id) * FROM trades ORDER BY trade_id, lsn DESC)
  WHERE op <> 'D'
),
paid AS (SELECT * FROM cur WHERE status IN ('paid', 'shipped', 'finished'))
, b AS (
  SELECT g.category_id, p.member_id, count(*) AS n FROM paid p JOIN goods g USING (goods_id) GROUP BY ALL
)
SELECT category_id, count(*) AS n_buyers, count(*) FILTER (WHERE n >= 2) AS n_repeat,
       count(*) FILTER (WHERE n >= 2) / count(*) AS rate
FROM b GROUP BY category_id
