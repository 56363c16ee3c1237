WITH ev AS (
  SELECT DISTINCT ON (log_id) log_id, goods_id, event_time
  FROM behavior_log
  WHERE event_time >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-06-01 00:00:00+00'
    AND lower(trim(action)) IN ('pv', 'fav', 'cart', 'buy')
),
first_change AS (SELECT DISTINCT ON (trade_id) trade_id, goods_id, unit_price, created_at FROM trades ORDER BY trade_id, lsn),
sale AS (SELECT DISTINCT ON (goods_id, created_at) * FROM first_change ORDER BY goods_id, created_at, trade_id DESC)
SELECT ev.log_id, ev.goods_id, ev.event_time, sale.trade_id, sale.unit_price AS last_price, sale.created_at AS sold_at
FROM ev ASOF LEFT JOIN sale ON ev.goods_id = sale.goods_id AND ev.event_time > sale.created_at
