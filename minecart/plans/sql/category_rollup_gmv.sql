WITH RECURSIVE up(category_id, ancestor, parent, distance) AS (
  SELECT category_id, category_id, parent_id, 0 FROM categories
  UNION ALL
  SELECT u.category_id, c.category_id, c.parent_id, u.distance + 1
  FROM up u JOIN categories c ON c.category_id = u.parent
  WHERE u.distance < 10000
),
cur AS (
  SELECT goods_id, pay_amount, lower(trim(status)) AS status
  FROM (SELECT DISTINCT ON (trade_id) * FROM trades ORDER BY trade_id, lsn DESC)
  WHERE op <> 'D'
),
direct AS (
  SELECT g.category_id, sum(p.pay_amount) AS gmv, count(*) AS n
  FROM cur p JOIN goods g USING (goods_id)
  WHERE p.status IN ('paid', 'shipped', 'finished')
  GROUP BY g.category_id
),
rolled AS (
  SELECT up.ancestor AS category_id, sum(d.gmv) AS gmv, sum(d.n) AS n
  FROM direct d JOIN up USING (category_id) GROUP BY up.ancestor
)
SELECT c.category_id, CAST(coalesce(r.gmv, 0) AS DECIMAL(22, 2)) AS gmv, CAST(coalesce(r.n, 0) AS BIGINT) AS n_trades
FROM categories c LEFT JOIN rolled r USING (category_id)
