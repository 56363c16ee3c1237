WITH ev AS (
  SELECT DISTINCT ON (log_id) log_id, member_id, goods_id, lower(trim(action)) AS action, event_time
  FROM behavior_log
  WHERE event_time >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-06-01 00:00:00+00'
    AND lower(trim(action)) IN ('pv', 'fav', 'cart', 'buy')
)
, last AS (SELECT member_id, goods_id, max(event_time) AS t FROM ev GROUP BY ALL),
r AS (
  SELECT s.sample_id, s.label,
         coalesce(1.0 / (1.0 + (epoch_us(TIMESTAMPTZ '2026-06-01 00:00:00+00') - epoch_us(l.t)) / 3600000000.0), 0.0) AS s
  FROM samples s LEFT JOIN last l USING (member_id, goods_id) WHERE s.split = 'train' AND s.label IS NOT NULL
)
, pos AS (SELECT s FROM r WHERE label = 1), neg AS (SELECT s FROM r WHERE label = 0),
u AS (SELECT sum(CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0.0 END) AS u FROM pos p, neg n)
SELECT count(*) AS n, count(*) FILTER (WHERE label = 1) AS n_pos,
       CASE WHEN (SELECT count(*) FROM pos) > 0 AND (SELECT count(*) FROM neg) > 0
            THEN (SELECT u FROM u) / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END AS auc,
       avg(-(label * ln(least(greatest(s, 1e-15), 1 - 1e-15)) + (1 - label) * ln(1 - least(greatest(s, 1e-15), 1 - 1e-15)))) AS logloss
FROM r
