WITH bl AS (
  SELECT log_id, sum(c) AS n_rows, count(*) AS n_versions FROM (
    SELECT log_id, member_id, goods_id, action, event_time, received_at, platform, device_id, stay_ms, extra, count(*) AS c
    FROM behavior_log GROUP BY ALL) GROUP BY log_id
),
tr AS (
  SELECT trade_id, lsn, sum(c) AS n_rows, count(*) AS n_versions FROM (
    SELECT trade_id, lsn, op, member_id, goods_id, qty, unit_price, coupon_amount, pay_amount, status, ship_city, created_at, updated_at, count(*) AS c
    FROM trades GROUP BY ALL) GROUP BY trade_id, lsn
)
SELECT 'behavior_log' AS table_name, CAST(sum(n_rows) AS BIGINT) AS n_rows, CAST(sum(n_versions) AS BIGINT) AS n_distinct_rows,
       count(*) AS n_keys, count(*) FILTER (WHERE n_rows > 1) AS n_repeated_keys,
       count(*) FILTER (WHERE n_versions > 1) AS n_conflicting_keys
FROM bl
UNION ALL
SELECT 'trades', CAST(sum(n_rows) AS BIGINT), CAST(sum(n_versions) AS BIGINT), count(*),
       count(*) FILTER (WHERE n_rows > 1), count(*) FILTER (WHERE n_versions > 1)
FROM tr
