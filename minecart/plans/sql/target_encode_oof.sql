WITH tr AS (
  SELECT sample_id, goods_id, label, CAST(CAST(('0x' || substr(md5('42:' || CAST(member_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 5 AS INTEGER) AS fold
  FROM samples WHERE split = 'train' AND label IS NOT NULL
),
enc AS (
  SELECT t.sample_id, 'train' AS split,
         ((SELECT coalesce(sum(o.label), 0) FROM tr o WHERE o.fold <> t.fold AND o.goods_id = t.goods_id)
          + 10 * (SELECT avg(o.label) FROM tr o WHERE o.fold <> t.fold))
         / ((SELECT count(*) FROM tr o WHERE o.fold <> t.fold AND o.goods_id = t.goods_id) + 10) AS te_goods
  FROM tr t
)
SELECT * FROM enc
UNION ALL
SELECT s.sample_id, 'test',
       ((SELECT coalesce(sum(o.label), 0) FROM tr o WHERE o.goods_id = s.goods_id) + 10 * (SELECT avg(label) FROM tr))
       / ((SELECT count(*) FROM tr o WHERE o.goods_id = s.goods_id) + 10)
FROM samples s WHERE s.split = 'test'
