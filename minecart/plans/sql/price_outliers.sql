WITH s AS (
  SELECT category_id, avg(ln(price)) AS mu, stddev_samp(ln(price)) AS sd, count(*) AS n
  FROM goods WHERE price > 0 AND price < 1000000 GROUP BY category_id HAVING count(*) >= 20
),
r AS (
  SELECT g.goods_id, g.category_id, g.price,
         CASE WHEN g.price IS NULL THEN 'missing'
              WHEN g.price <= 0 THEN 'non_positive'
              WHEN g.price >= 1000000 THEN 'placeholder'
              WHEN ln(g.price) > s.mu + 4 * s.sd THEN 'high'
              WHEN ln(g.price) < s.mu - 4 * s.sd THEN 'low' END AS reason
  FROM goods g LEFT JOIN s USING (category_id)
)
SELECT * FROM r WHERE reason IS NOT NULL
