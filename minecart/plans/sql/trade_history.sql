WITH change AS (SELECT DISTINCT ON (trade_id, lsn) * FROM trades),
begun AS (
  SELECT *, (SELECT max(e.updated_at) FROM change e WHERE e.trade_id = c.trade_id AND e.lsn <= c.lsn) AS valid_from,
         (SELECT min(n.lsn) FROM change n WHERE n.trade_id = c.trade_id AND n.lsn > c.lsn) AS next_lsn
  FROM change c
)
SELECT b.trade_id, b.lsn, b.member_id, b.goods_id, lower(trim(b.status)) AS status, b.pay_amount, b.created_at,
       b.valid_from, n.valid_from AS valid_to
FROM begun b LEFT JOIN begun n ON n.trade_id = b.trade_id AND n.lsn = b.next_lsn
WHERE b.op <> 'D'
