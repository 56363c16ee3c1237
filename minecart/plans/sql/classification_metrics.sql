WITH ev AS (
  SELECT DISTINCT ON (log_id) log_id, member_id, goods_id, lower(trim(action)) AS action, event_time
  FROM behavior_log
  WHERE event_time >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-06-01 00:00:00+00'
    AND lower(trim(action)) IN ('pv', 'fav', 'cart', 'buy')
)
, c AS (SELECT DISTINCT member_id, goods_id FROM ev WHERE action = 'cart' AND event_time >= TIMESTAMPTZ '2026-05-02 00:00:00+00'),
r AS (
  SELECT s.label, CASE WHEN c.member_id IS NOT NULL THEN 1 ELSE 0 END AS pred
  FROM samples s LEFT JOIN c USING (member_id, goods_id) WHERE s.split = 'train' AND s.label IS NOT NULL
),
k AS (SELECT cls FROM (VALUES (0), (1)) v(cls)),
m AS (
  SELECT cls, count(*) FILTER (WHERE label = cls) AS support, count(*) FILTER (WHERE label = cls AND pred = cls) AS correct,
         count(*) FILTER (WHERE pred = cls) AS predicted
  FROM k, r GROUP BY cls
),
p AS (
  SELECT cls, support, CASE WHEN predicted > 0 THEN correct / predicted END AS precision,
         CASE WHEN support > 0 THEN correct / support END AS recall FROM m
)
SELECT CAST(cls AS INTEGER) AS class, support, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1
FROM p
