WITH rel AS (
  SELECT 'behavior_log.member_id' AS relation, CAST(member_id AS BIGINT) AS v, member_id IN (SELECT member_id FROM members) AS ok FROM behavior_log WHERE member_id IS NOT NULL
  UNION ALL SELECT 'trades.member_id', member_id, member_id IN (SELECT member_id FROM members) FROM trades WHERE member_id IS NOT NULL
  UNION ALL SELECT 'samples.member_id', member_id, member_id IN (SELECT member_id FROM members) FROM samples WHERE member_id IS NOT NULL
  UNION ALL SELECT 'behavior_log.goods_id', goods_id, goods_id IN (SELECT goods_id FROM goods) FROM behavior_log WHERE goods_id IS NOT NULL
  UNION ALL SELECT 'trades.goods_id', goods_id, goods_id IN (SELECT goods_id FROM goods) FROM trades WHERE goods_id IS NOT NULL
  UNION ALL SELECT 'samples.goods_id', goods_id, goods_id IN (SELECT goods_id FROM goods) FROM samples WHERE goods_id IS NOT NULL
  UNION ALL SELECT 'goods.category_id', category_id, category_id IN (SELECT category_id FROM categories) FROM goods WHERE category_id IS NOT NULL
  UNION ALL SELECT 'categories.parent_id', parent_id, parent_id IN (SELECT category_id FROM categories) FROM categories WHERE parent_id IS NOT NULL
  UNION ALL SELECT 'reviews.trade_id', trade_id, trade_id IN (SELECT trade_id FROM trades) FROM reviews WHERE trade_id IS NOT NULL
)
SELECT relation, count(*) AS n_rows, count(*) FILTER (WHERE NOT ok) AS n_orphan_rows,
       count(DISTINCT v) FILTER (WHERE NOT ok) AS n_orphan_keys
FROM rel GROUP BY relation
