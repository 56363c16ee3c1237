WITH cur AS (
  SELECT trade_id, member_id, goods_id, qty, unit_price, coupon_amount, pay_amount, lower(trim(status)) AS status,
         ship_city, created_at, updated_at, lsn AS last_lsn
  FROM (SELECT DISTINCT ON (trade_id) * FROM trades ORDER BY trade_id, lsn DESC)
  WHERE op <> 'D'
),
paid AS (SELECT * FROM cur WHERE status IN ('paid', 'shipped', 'finished'))
, m AS (
  SELECT member_id,
         CAST(DATE '2026-06-01' - CAST(timezone('UTC', max(created_at)) AS DATE) AS INTEGER) AS recency_days,
         count(*) AS frequency, CAST(sum(pay_amount) AS DECIMAL(22, 2)) AS monetary
  FROM paid WHERE created_at < TIMESTAMPTZ '2026-06-01 00:00:00+00' GROUP BY member_id
)
SELECT member_id, recency_days, frequency, monetary,
       CAST(ntile(5) OVER (ORDER BY recency_days DESC, member_id) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency, member_id) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY monetary NULLS FIRST, member_id) AS INTEGER) AS m_score
FROM m
