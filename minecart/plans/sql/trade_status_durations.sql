WITH ch AS (SELECT *, lower(trim(status)) AS st FROM trades),
t AS (
  SELECT trade_id, min(created_at) AS created_at,
         min(updated_at) FILTER (WHERE st = 'paid') AS paid_at,
         min(updated_at) FILTER (WHERE st = 'shipped') AS shipped_at
  FROM ch GROUP BY trade_id
),
d AS (
  SELECT CAST(timezone('UTC', created_at) AS DATE) AS day,
         CAST(floor((epoch_us(paid_at) - epoch_us(created_at)) / 1000000) AS BIGINT) AS pay_s,
         CAST(floor((epoch_us(shipped_at) - epoch_us(paid_at)) / 1000000) AS BIGINT) AS ship_s
  FROM t WHERE paid_at IS NOT NULL
)
SELECT day, count(*) AS n_paid,
       CAST(quantile_disc(pay_s, 0.5) AS BIGINT) AS median_pay,
       CAST(quantile_disc(ship_s, 0.5) AS BIGINT) AS median_ship
FROM d GROUP BY day
