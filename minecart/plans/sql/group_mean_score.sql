WITH tr AS (SELECT * FROM samples WHERE split = 'train' AND label IS NOT NULL),
g AS (SELECT goods_id, avg(label) AS m FROM tr GROUP BY goods_id)
SELECT s.sample_id, CAST(coalesce(g.m, (SELECT avg(label) FROM tr)) AS DOUBLE) AS prediction, g.m IS NOT NULL AS seen
FROM samples s LEFT JOIN g USING (goods_id) WHERE s.split = 'test'
