WITH cur AS (
  SELECT trade_id, member_id, goods_id, qty, unit_price, coupon_amount, pay_amount, lower(trim(status)) AS status,
         ship_city, created_at, updated_at, lsn AS last_lsn
  FROM (SELECT DISTINCT ON (trade_id) * FROM trades ORDER BY trade_id, lsn DESC)
  WHERE op <> 'D'
),
paid AS (SELECT * FROM cur WHERE status IN ('paid', 'shipped', 'finished'))
, m AS (
  SELECT member_id,
         CAST(coalesce(sum(pay_amount) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-05-01 00:00:00+00'), 0) AS DOUBLE) AS pred,
         CAST(coalesce(sum(pay_amount) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-05-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-06-01 00:00:00+00'), 0) AS DOUBLE) AS actual
  FROM paid GROUP BY member_id
),
r AS (SELECT * FROM m WHERE pred > 0 OR actual > 0)
SELECT count(*) AS n, sqrt(avg((pred - actual) ^ 2)) AS rmse, avg(abs(pred - actual)) AS mae,
       CASE WHEN sum((actual - (SELECT avg(actual) FROM r)) ^ 2) <> 0
            THEN 1 - sum((pred - actual) ^ 2) / sum((actual - (SELECT avg(actual) FROM r)) ^ 2) END AS r2
FROM r
