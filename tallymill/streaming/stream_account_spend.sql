SELECT account_id, count(*) AS payment_count, sum(usd)::DECIMAL(24, 2) AS net_usd, max(paid_ts) AS last_paid_ts,
       min(paid_ts) FILTER (balance >= 100) AS reached_ts
FROM (
    SELECT *, sum(usd) OVER (PARTITION BY account_id ORDER BY paid_ts, payment_id) AS balance
    FROM priced_payments WHERE account_id IS NOT NULL
)
GROUP BY account_id
