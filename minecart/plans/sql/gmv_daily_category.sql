WITH cur AS (
  SELECT trade_id, member_id, goods_id, qty, unit_price, coupon_amount, pay_amount, lower(trim(status)) AS status,
         ship_city, created_at, updated_at, lsn AS last_lsn
  FROM (SELECT DISTINCT ON (trade_id) * FROM trades ORDER BY trade_id, lsn DESC)
  WHERE op <> 'D'
),
paid AS (SELECT * FROM cur WHERE status IN ('paid', 'shipped', 'finished'))
SELECT CAST(timezone('UTC', p.created_at) AS DATE) AS day, g.category_id,
       CAST(sum(p.pay_amount) AS DECIMAL(22, 2)) AS gmv, count(*) AS n_trades
FROM paid p LEFT JOIN goods g USING (goods_id) GROUP BY ALL
