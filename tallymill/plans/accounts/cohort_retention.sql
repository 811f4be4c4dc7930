WITH active AS (
    SELECT DISTINCT account_id, date_trunc('week', event_ts)::DATE AS week_start FROM timely_events
),
observed AS (
    SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start FROM active
)
SELECT cohort_week, ((o.week_start - cohort_week) // 7)::INT AS week_index, count(*) AS cohort_size,
       count(a.account_id) AS retained, retained / cohort_size AS retention_rate
FROM (SELECT account_id, date_trunc('week', signup_ts)::DATE AS cohort_week FROM accounts) m
JOIN observed o ON o.week_start >= cohort_week
LEFT JOIN active a ON a.account_id = m.account_id AND a.week_start = o.week_start
GROUP BY 1, 2
