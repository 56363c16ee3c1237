SELECT s.sample_id, s.goods_id, coalesce(c.n, 0) AS goods_count
FROM samples s LEFT JOIN (SELECT goods_id, count(*) AS n FROM samples WHERE split = 'train' GROUP BY goods_id) c USING (goods_id)
