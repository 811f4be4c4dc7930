WITH active AS (
    SELECT DISTINCT account_id, date_trunc('week', event_ts)::DATE AS active_week
    FROM timely_events WHERE account_id IS NOT NULL
),
calendar AS (
    SELECT unnest(generate_series(min(active_week), max(active_week), INTERVAL 7 DAY))::DATE AS week_start FROM active
),
states AS (
    SELECT week_start, first_week = week_start AS is_new, list_contains(active_weeks, week_start) AS is_active,
           list_contains(active_weeks, week_start - 7) AS was_active
    FROM calendar
    JOIN (SELECT min(active_week) AS first_week, list(active_week) AS active_weeks FROM active GROUP BY account_id)
      ON first_week <= week_start
)
SELECT week_start, count(*) FILTER (is_active) AS active_accounts, count(*) FILTER (is_new) AS new_accounts,
       count(*) FILTER (is_active AND was_active) AS kept_accounts,
       count(*) FILTER (is_active AND NOT was_active AND NOT is_new) AS returned_accounts,
       count(*) FILTER (was_active AND NOT is_active) AS lost_accounts
FROM states
GROUP BY week_start
