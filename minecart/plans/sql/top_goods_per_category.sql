WITH cur AS (
  SELECT trade_id, member_id, goods_id, qty, unit_price, coupon_amount, pay_amount, lower(trim(status)) AS status,
         ship_city, created_at, updated_at, lsn AS last_lsn
  FROM (SELECT DISTINCT ON (trade_id) * FROM trades ORDER BY trade_id, lsn DESC)
  WHERE op <> 'D'
),
paid AS (SELECT * FROM cur WHERE status IN ('paid', 'shipped', 'finished'))
, q AS (
  SELECT g.category_id, p.goods_id, CAST(sum(p.qty) AS BIGINT) AS qty_sold
  FROM paid p JOIN goods g USING (goods_id) GROUP BY ALL
),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY category_id ORDER BY qty_sold DESC, goods_id) AS INTEGER) AS rank FROM q)
SELECT category_id, rank, goods_id, qty_sold FROM r WHERE rank <= 10
