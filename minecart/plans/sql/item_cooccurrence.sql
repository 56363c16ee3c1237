WITH ev AS (
  SELECT DISTINCT ON (log_id) log_id, member_id, goods_id, lower(trim(action)) AS action, event_time
  FROM behavior_log
  WHERE event_time >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-06-01 00:00:00+00'
    AND lower(trim(action)) IN ('pv', 'fav', 'cart', 'buy')
)
, o AS (SELECT *, lag(event_time) OVER (PARTITION BY member_id ORDER BY event_time, log_id) AS prev FROM ev),
s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(event_time) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY member_id ORDER BY event_time, log_id ROWS UNBOUNDED PRECEDING) AS sno
  FROM o
),
sg AS (SELECT DISTINCT member_id, sno, goods_id FROM s),
pairs AS (
  SELECT a.goods_id AS goods_a, b.goods_id AS goods_b, count(*) AS n_sessions
  FROM sg a JOIN sg b ON a.member_id = b.member_id AND a.sno = b.sno AND a.goods_id < b.goods_id
  GROUP BY ALL HAVING count(*) >= 2
),
n AS (SELECT goods_id, count(*) AS n FROM sg GROUP BY goods_id),
sim AS (
  SELECT goods_id, similar_goods_id, n_sessions / sqrt(na.n * nb.n) AS sim
  FROM (SELECT goods_a AS goods_id, goods_b AS similar_goods_id, n_sessions FROM pairs
        UNION ALL SELECT goods_b, goods_a, n_sessions FROM pairs) x
  JOIN n na USING (goods_id) JOIN n nb ON nb.goods_id = x.similar_goods_id
),
top20 AS (
  SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY goods_id ORDER BY sim DESC, similar_goods_id) AS INTEGER) AS rank FROM sim)
  WHERE rank <= 20
)
SELECT goods_a, goods_b, n_sessions FROM pairs
