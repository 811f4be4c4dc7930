WITH facts AS (
    SELECT event_ts::DATE AS report_day, event_id, account_id AS visitor FROM timely_events
    UNION ALL BY NAME
    SELECT signup_ts::DATE AS report_day, account_id AS newcomer FROM accounts
    UNION ALL BY NAME
    SELECT paid_ts::DATE AS report_day, CASE WHEN amount > 0 THEN account_id END AS buyer, usd FROM priced_payments
)
SELECT report_day, count(event_id) AS event_count, count(DISTINCT visitor) AS active_accounts,
       count(newcomer) AS signups, count(DISTINCT buyer) AS buyers, coalesce(sum(usd), 0)::DECIMAL(24, 2) AS net_usd,
       net_usd::DOUBLE / nullif(active_accounts, 0) AS usd_per_active
FROM facts
GROUP BY report_day
