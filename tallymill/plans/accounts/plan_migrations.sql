WITH turns AS (
    SELECT account_id, entry_ts, if(closed, 'closed', coalesce(plan_name, 'unknown')) AS to_plan,
           {'closed': closed, 'plan_name': if(closed, NULL, plan_name)} AS state
    FROM plan_entries
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY account_id ORDER BY entry_ts)
),
moves AS (
    SELECT *, lag(to_plan) OVER in_time AS from_plan, lag(entry_ts) OVER in_time AS since_ts
    FROM turns WINDOW in_time AS (PARTITION BY account_id ORDER BY entry_ts)
)
SELECT date_trunc('month', entry_ts)::DATE AS month_start, from_plan, to_plan, count(*) AS moves,
       count(DISTINCT account_id) AS account_count, avg(entry_ts::DATE - since_ts::DATE) AS mean_days_before
FROM moves WHERE since_ts IS NOT NULL GROUP BY ALL
