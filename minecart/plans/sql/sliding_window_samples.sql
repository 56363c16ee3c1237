WITH ev AS (
  SELECT DISTINCT ON (log_id) log_id, member_id, goods_id, lower(trim(action)) AS action,
         timezone('UTC', event_time) AS happened
  FROM behavior_log
  WHERE event_time >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-06-01 00:00:00+00'
    AND lower(trim(action)) IN ('pv', 'fav', 'cart', 'buy')
),
cutoffs AS (SELECT unnest(generate_series(TIMESTAMP '2026-03-09', TIMESTAMP '2026-06-01', INTERVAL 7 DAY)) AS c),
seen AS (SELECT * FROM cutoffs JOIN ev ON happened >= c - INTERVAL 7 DAY AND happened < c),
bought AS (SELECT DISTINCT c, member_id, goods_id FROM cutoffs JOIN ev ON happened >= c AND happened < c + INTERVAL 7 DAY
           WHERE action = 'buy'),
m AS (SELECT c, member_id, count(*) AS m_events FROM seen GROUP BY ALL),
g AS (SELECT c, goods_id, count(DISTINCT member_id) AS g_members FROM seen GROUP BY ALL),
p AS (
  SELECT c, member_id, goods_id, count(*) FILTER (action = 'pv') AS n_pv, count(*) FILTER (action = 'fav') AS n_fav,
         count(*) FILTER (action = 'cart') AS n_cart, count(*) FILTER (action = 'buy') AS n_buy,
         (epoch_us(c) - epoch_us(max(happened))) / 3600000000 AS hours_since
  FROM seen GROUP BY c, member_id, goods_id
)
SELECT CAST(c AS DATE) AS cutoff, member_id, goods_id, n_pv, n_fav, n_cart, n_buy, hours_since, m_events, g_members,
       CASE WHEN c < TIMESTAMP '2026-06-01' THEN CAST(b.member_id IS NOT NULL AS INTEGER) END AS label
FROM p JOIN m USING (c, member_id) JOIN g USING (c, goods_id) LEFT JOIN bought b USING (c, member_id, goods_id)
