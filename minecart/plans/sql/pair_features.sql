WITH ev AS (
  SELECT DISTINCT ON (log_id) log_id, member_id, goods_id, lower(trim(action)) AS action, event_time
  FROM behavior_log
  WHERE event_time >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-06-01 00:00:00+00'
    AND lower(trim(action)) IN ('pv', 'fav', 'cart', 'buy')
)
, pairs AS (SELECT DISTINCT member_id, goods_id FROM samples),
h AS (
  SELECT member_id, goods_id, count(*) FILTER (WHERE action = 'pv') AS n_pv, count(*) FILTER (WHERE action = 'fav') AS n_fav,
         count(*) FILTER (WHERE action = 'cart') AS n_cart, count(*) FILTER (WHERE action = 'buy') AS n_buy,
         min(event_time) AS first_time, max(event_time) AS last_time
  FROM ev GROUP BY ALL
)
SELECT p.member_id, p.goods_id, coalesce(n_pv, 0) AS n_pv, coalesce(n_fav, 0) AS n_fav, coalesce(n_cart, 0) AS n_cart,
       coalesce(n_buy, 0) AS n_buy, first_time, last_time,
       (epoch_us(TIMESTAMPTZ '2026-06-01 00:00:00+00') - epoch_us(last_time)) / 3600000000.0 AS hours_since
FROM pairs p LEFT JOIN h USING (member_id, goods_id)
