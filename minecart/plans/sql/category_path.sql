WITH RECURSIVE up(category_id, ancestor, parent, distance) AS (
  SELECT category_id, category_id, parent_id, 0 FROM categories
  UNION ALL
  SELECT u.category_id, c.category_id, c.parent_id, u.distance + 1
  FROM up u JOIN categories c ON c.category_id = u.parent
  WHERE u.distance < 10000
),
r AS (SELECT category_id, ancestor AS root_id, distance + 1 AS depth FROM up WHERE parent IS NULL),
p AS (
  SELECT up.category_id, string_agg(CAST(up.ancestor AS VARCHAR), '/' ORDER BY up.distance DESC) AS path
  FROM up JOIN r USING (category_id) GROUP BY up.category_id
)
SELECT c.category_id, CAST(r.root_id AS INTEGER) AS root_id, CAST(r.depth AS INTEGER) AS depth, p.path
FROM categories c LEFT JOIN r USING (category_id) LEFT JOIN p USING (category_id)
