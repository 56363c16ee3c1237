WITH s AS (
  SELECT avg(ln(price)) AS mu, stddev_samp(ln(price)) AS sd FROM goods WHERE price > 0 AND price < 1000000
)
SELECT goods_id, CASE WHEN price > 0 AND price < 1000000 THEN (ln(price) - mu) / sd END AS price_z FROM goods, s
