WITH ev AS (
  SELECT DISTINCT ON (log_id) log_id, member_id, goods_id, lower(trim(action)) AS action,
         event_time, received_at, lower(trim(platform)) AS platform, device_id, stay_ms, extra,
         CAST(timezone('UTC', event_time) AS DATE) AS event_date
  FROM behavior_log
  WHERE event_time >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-06-01 00:00:00+00'
    AND lower(trim(action)) IN ('pv', 'fav', 'cart', 'buy')
)
, g AS (
  SELECT goods_id, count(*) FILTER (WHERE action = 'pv') AS n_pv, count(*) FILTER (WHERE action = 'buy') AS n_buy
  FROM ev GROUP BY goods_id HAVING n_pv + n_buy > 0),
p AS (SELECT sum(n_buy) / sum(n_pv) AS prior FROM g)
SELECT goods_id, n_pv, n_buy, (n_buy + 20 * prior) / (n_pv + 20) AS cvr FROM g, p
