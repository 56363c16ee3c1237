WITH cur AS (
  SELECT trade_id, member_id, goods_id, qty, unit_price, coupon_amount, pay_amount, lower(trim(status)) AS status,
         ship_city, created_at, updated_at, lsn AS last_lsn
  FROM (SELECT DISTINCT ON (trade_id) * FROM trades ORDER BY trade_id, lsn DESC)
  WHERE op <> 'D'
),
paid AS (SELECT * FROM cur WHERE status IN ('paid', 'shipped', 'finished'))
, d AS (
  SELECT g.category_id, CAST(timezone('UTC', p.created_at) AS DATE) AS day, sum(p.pay_amount) AS gmv
  FROM paid p JOIN goods g USING (goods_id) GROUP BY ALL
),
grid AS (
  SELECT c.category_id, CAST(r.day AS DATE) AS day
  FROM (SELECT DISTINCT category_id FROM d) c, range(DATE '2026-03-01', DATE '2026-06-01', INTERVAL 1 DAY) r(day)
),
s AS (
  SELECT grid.category_id, grid.day, CAST(coalesce(d.gmv, 0) AS DECIMAL(22, 2)) AS gmv
  FROM grid LEFT JOIN d USING (category_id, day)
)
SELECT category_id, day, gmv,
       CASE WHEN day >= DATE '2026-03-07' THEN avg(CAST(gmv AS DOUBLE)) OVER (PARTITION BY category_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS ma7
FROM s
