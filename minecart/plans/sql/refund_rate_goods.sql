WITH ch AS (SELECT *, lower(trim(status)) AS st FROM trades),
last AS (SELECT DISTINCT ON (trade_id) trade_id, op, st, goods_id FROM ch ORDER BY trade_id, lsn DESC),
ever AS (SELECT DISTINCT trade_id FROM ch WHERE st IN ('paid', 'shipped', 'finished', 'refunded'))
SELECT l.goods_id, count(*) AS n_paid, count(*) FILTER (WHERE l.st = 'refunded') AS n_refunded,
       count(*) FILTER (WHERE l.st = 'refunded') / count(*) AS rate
FROM last l JOIN ever USING (trade_id)
WHERE l.op <> 'D'
GROUP BY l.goods_id
