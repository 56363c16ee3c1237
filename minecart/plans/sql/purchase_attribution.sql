WITH last AS (SELECT DISTINCT ON (trade_id) * FROM trades ORDER BY trade_id, lsn DESC),
paid AS (
  SELECT trade_id, member_id, created_at, coalesce(pay_amount, 0) AS pay
  FROM last WHERE op <> 'D' AND lower(trim(status)) IN ('paid', 'shipped', 'finished')
),
ev AS (
  SELECT DISTINCT ON (log_id) log_id, member_id, event_time, extra
  FROM behavior_log
  WHERE event_time >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-06-01 00:00:00+00'
    AND lower(trim(action)) IN ('pv', 'fav', 'cart', 'buy')
),
payload AS (SELECT log_id, member_id, event_time, CASE WHEN json_valid(extra) THEN CAST(extra AS JSON) END AS j FROM ev),
touch AS (
  SELECT log_id, member_id, event_time, lower(trim(j ->> '$.ref')) AS ref
  FROM payload WHERE json_type(j, '$.ref') = 'VARCHAR' AND trim(j ->> '$.ref') <> ''
),
credit AS (
  SELECT trade_id, pay, coalesce(ref, '') AS ref, count(*) OVER (PARTITION BY trade_id) AS n,
         row_number() OVER (PARTITION BY trade_id ORDER BY event_time DESC, log_id DESC) = 1 AS is_last
  FROM paid LEFT JOIN touch ON touch.member_id = paid.member_id
       AND event_time >= created_at - INTERVAL 168 HOUR AND event_time < created_at
)
SELECT ref, count(*) FILTER (is_last) AS n_last, CAST(coalesce(sum(pay) FILTER (is_last), 0) AS DECIMAL(22, 2)) AS last_gmv,
       sum(CAST(pay AS DOUBLE) / n) AS linear_gmv
FROM credit GROUP BY ref
