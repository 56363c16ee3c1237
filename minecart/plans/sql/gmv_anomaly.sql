WITH cur AS (
  SELECT trade_id, member_id, goods_id, qty, unit_price, coupon_amount, pay_amount, lower(trim(status)) AS status,
         ship_city, created_at, updated_at, lsn AS last_lsn
  FROM (SELECT DISTINCT ON (trade_id) * FROM trades ORDER BY trade_id, lsn DESC)
  WHERE op <> 'D'
),
paid AS (SELECT * FROM cur WHERE status IN ('paid', 'shipped', 'finished'))
, d AS (SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, sum(pay_amount) AS gmv FROM paid GROUP BY ALL),
s AS (
  SELECT CAST(r.day AS DATE) AS day, CAST(coalesce(d.gmv, 0) AS DECIMAL(22, 2)) AS gmv
  FROM range(DATE '2026-03-01', DATE '2026-06-01', INTERVAL 1 DAY) r(day) LEFT JOIN d ON d.day = CAST(r.day AS DATE)
),
w AS (
  SELECT day, gmv,
         avg(CAST(gmv AS DOUBLE)) OVER (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS mu,
         stddev_samp(CAST(gmv AS DOUBLE)) OVER (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS sd
  FROM s
)
SELECT day, gmv, CASE WHEN sd <> 0 THEN (CAST(gmv AS DOUBLE) - mu) / sd END AS z,
       coalesce(abs(CASE WHEN sd <> 0 THEN (CAST(gmv AS DOUBLE) - mu) / sd END) > 3, false) AS flagged
FROM w WHERE day >= DATE '2026-03-29'
