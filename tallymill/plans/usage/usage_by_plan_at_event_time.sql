SELECT date_trunc('week', event_ts)::DATE AS week_start,
       CASE WHEN closed THEN 'closed' ELSE coalesce(p.plan_name, 'unknown') END AS plan_name,
       count(*) AS event_count, count(DISTINCT e.account_id) AS active_accounts
FROM timely_events e
ASOF LEFT JOIN plan_entries p ON p.account_id = e.account_id AND entry_ts <= event_ts
WHERE e.account_id IS NOT NULL
GROUP BY 1, 2
