SELECT member_id, goods_id, count(*) AS n_samples, count(*) FILTER (WHERE label = 1) AS n_pos
FROM samples WHERE split = 'train' AND label IS NOT NULL
GROUP BY member_id, goods_id
HAVING count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0
