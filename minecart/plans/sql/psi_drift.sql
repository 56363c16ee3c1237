WITH ev AS (
  SELECT DISTINCT ON (log_id) log_id, member_id, goods_id, lower(trim(action)) AS action, event_time
  FROM behavior_log
  WHERE event_time >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-06-01 00:00:00+00'
    AND lower(trim(action)) IN ('pv', 'fav', 'cart', 'buy')
)
, pp AS (SELECT member_id, goods_id, count(*) FILTER (WHERE action = 'pv') AS pv FROM ev GROUP BY ALL),
r AS (
  SELECT s.split, coalesce(CAST(m.level AS VARCHAR), 'missing') AS level,
         CASE WHEN coalesce(pp.pv, 0) = 0 THEN '0' WHEN pp.pv = 1 THEN '1' WHEN pp.pv = 2 THEN '2'
              WHEN pp.pv <= 5 THEN '3-5' ELSE '6+' END AS pv_bin
  FROM samples s LEFT JOIN pp USING (member_id, goods_id) LEFT JOIN members m USING (member_id)
),
l AS (SELECT 'level' AS feature, level AS bin, split FROM r UNION ALL SELECT 'pair_pv', pv_bin, split FROM r),
b AS (SELECT feature, bin, count(*) FILTER (WHERE split = 'train') AS a, count(*) FILTER (WHERE split = 'test') AS e FROM l GROUP BY ALL),
t AS (SELECT feature, sum(a) AS all_a, sum(e) AS all_e FROM b GROUP BY feature),
s AS (SELECT feature, greatest(a / all_a, 0.0001) AS pa, greatest(e / all_e, 0.0001) AS pe FROM b JOIN t USING (feature))
SELECT feature, sum((pa - pe) * ln(pa / pe)) AS psi FROM s GROUP BY feature
