WITH ev AS (
  SELECT DISTINCT ON (log_id) log_id, member_id, goods_id, lower(trim(action)) AS action,
         event_time, received_at, lower(trim(platform)) AS platform, device_id, stay_ms, extra,
         CAST(timezone('UTC', event_time) AS DATE) AS event_date
  FROM behavior_log
  WHERE event_time >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-06-01 00:00:00+00'
    AND lower(trim(action)) IN ('pv', 'fav', 'cart', 'buy')
)
, cohort AS (
  SELECT member_id,
         date_trunc('week', CAST(timezone('UTC', registered_at) AS DATE)) AS cohort_week
  FROM members
  WHERE registered_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND registered_at < TIMESTAMPTZ '2026-06-01 00:00:00+00'
),
sizes AS (SELECT cohort_week, count(*) AS n_members FROM cohort GROUP BY cohort_week),
grid AS (
  SELECT cohort_week, n_members, CAST(w AS INTEGER) AS week_n
  FROM sizes, range(0, 60) t(w)
  WHERE cohort_week + INTERVAL (7 * w) DAY < DATE '2026-06-01'
),
act AS (SELECT DISTINCT member_id, date_trunc('week', event_date) AS w FROM ev)
SELECT g.cohort_week::DATE AS cohort_week, g.week_n, g.n_members,
       count(DISTINCT a.member_id) AS n_active,
       count(DISTINCT a.member_id) / g.n_members AS rate
FROM grid g
LEFT JOIN cohort c ON c.cohort_week = g.cohort_week
LEFT JOIN act a ON a.member_id = c.member_id AND a.w = g.cohort_week + INTERVAL (7 * g.week_n) DAY
GROUP BY g.cohort_week, g.week_n, g.n_members
