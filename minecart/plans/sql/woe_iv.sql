WITH ev AS (
  SELECT DISTINCT ON (log_id) log_id, member_id, goods_id, lower(trim(action)) AS action, event_time
  FROM behavior_log
  WHERE event_time >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-06-01 00:00:00+00'
    AND lower(trim(action)) IN ('pv', 'fav', 'cart', 'buy')
)
, pc AS (SELECT member_id, goods_id, count(*) FILTER (WHERE action = 'cart') AS cart FROM ev GROUP BY ALL),
r AS (
  SELECT s.label, coalesce(CAST(m.level AS VARCHAR), 'missing') AS level,
         CASE WHEN coalesce(pc.cart, 0) >= 2 THEN '2+' ELSE CAST(coalesce(pc.cart, 0) AS VARCHAR) END AS cart_bin
  FROM samples s LEFT JOIN pc USING (member_id, goods_id) LEFT JOIN members m USING (member_id)
  WHERE s.split = 'train' AND s.label IS NOT NULL
),
l AS (SELECT 'level' AS feature, level AS bin, label FROM r UNION ALL SELECT 'pair_cart', cart_bin, label FROM r),
b AS (SELECT feature, bin, count(*) AS n, count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label = 0) AS n_neg FROM l GROUP BY ALL),
t AS (SELECT feature, sum(n_pos) AS all_pos, sum(n_neg) AS all_neg FROM b GROUP BY feature),
w AS (
  SELECT b.*, ln(((n_pos + 0.5) / all_pos) / ((n_neg + 0.5) / all_neg)) AS woe,
         ((n_pos + 0.5) / all_pos - (n_neg + 0.5) / all_neg) * ln(((n_pos + 0.5) / all_pos) / ((n_neg + 0.5) / all_neg)) AS part
  FROM b JOIN t USING (feature)
)
SELECT feature, bin, n, n_pos, woe, sum(part) OVER (PARTITION BY feature) AS iv FROM w
