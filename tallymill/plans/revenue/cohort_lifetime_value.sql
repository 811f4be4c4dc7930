WITH members AS (
    SELECT account_id, date_trunc('month', signup_ts)::DATE AS cohort_month, coalesce(channel, 'unknown') AS channel
    FROM accounts
),
revenue AS (
    SELECT cohort_month, channel, date_trunc('month', paid_ts)::DATE AS paid_month, sum(usd) AS usd
    FROM priced_payments JOIN members USING (account_id)
    GROUP BY ALL
),
months AS (
    SELECT unnest(generate_series(min(paid_month), max(paid_month), INTERVAL 1 MONTH))::DATE AS paid_month FROM revenue
)
SELECT cohort_month, channel, date_diff('month', cohort_month, paid_month)::INT AS month_index, cohort_size,
       coalesce(usd, 0)::DECIMAL(24, 2) AS net_usd,
       (sum(net_usd) OVER timeline)::DOUBLE / cohort_size AS usd_per_account
FROM (SELECT cohort_month, channel, count(*) AS cohort_size FROM members GROUP BY ALL)
JOIN months ON paid_month >= cohort_month
LEFT JOIN revenue USING (cohort_month, channel, paid_month)
WINDOW timeline AS (PARTITION BY cohort_month, channel ORDER BY paid_month)
