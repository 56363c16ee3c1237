WITH ev AS (
  SELECT DISTINCT ON (log_id) log_id, member_id, goods_id, lower(trim(action)) AS action, event_time
  FROM behavior_log
  WHERE event_time >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-06-01 00:00:00+00'
    AND lower(trim(action)) IN ('pv', 'fav', 'cart', 'buy')
)
, w AS (
  SELECT *, event_time >= TIMESTAMPTZ '2026-05-25 00:00:00+00' AS d7, event_time >= TIMESTAMPTZ '2026-05-02 00:00:00+00' AS d30 FROM ev
),
m AS (SELECT member_id, count(*) FILTER (WHERE action = 'pv' AND d7) AS m_pv_7d, count(*) FILTER (WHERE action = 'cart' AND d7) AS m_cart_7d,
             count(*) FILTER (WHERE action = 'buy' AND d30) AS m_buy_30d FROM w GROUP BY member_id),
g AS (SELECT goods_id, count(*) FILTER (WHERE action = 'pv' AND d7) AS g_pv_7d, count(*) FILTER (WHERE action = 'buy' AND d30) AS g_buy_30d
      FROM w GROUP BY goods_id),
p AS (SELECT member_id, goods_id, count(*) FILTER (WHERE action = 'pv' AND d30) AS p_pv_30d,
             count(*) FILTER (WHERE action = 'fav' AND d30) AS p_fav_30d, count(*) FILTER (WHERE action = 'cart' AND d30) AS p_cart_30d,
             max(event_time) AS last FROM w GROUP BY member_id, goods_id)
SELECT s.sample_id, s.split, s.label, coalesce(m.m_pv_7d, 0) AS m_pv_7d, coalesce(m.m_cart_7d, 0) AS m_cart_7d,
       coalesce(m.m_buy_30d, 0) AS m_buy_30d, coalesce(g.g_pv_7d, 0) AS g_pv_7d, coalesce(g.g_buy_30d, 0) AS g_buy_30d,
       coalesce(p.p_pv_30d, 0) AS p_pv_30d, coalesce(p.p_fav_30d, 0) AS p_fav_30d, coalesce(p.p_cart_30d, 0) AS p_cart_30d,
       (epoch_us(TIMESTAMPTZ '2026-06-01 00:00:00+00') - epoch_us(p.last)) / 3600000000.0 AS p_hours_since,
       mb.level, CASE WHEN gd.price > 0 AND gd.price < 1000000 THEN gd.price END AS price
FROM samples s
LEFT JOIN m ON m.member_id = s.member_id
LEFT JOIN g ON g.goods_id = s.goods_id
LEFT JOIN p ON p.member_id = s.member_id AND p.goods_id = s.goods_id
LEFT JOIN members mb ON mb.member_id = s.member_id
LEFT JOIN goods gd ON gd.goods_id = s.goods_id
