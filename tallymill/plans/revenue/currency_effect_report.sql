WITH months AS (
    SELECT date_trunc('month', paid_ts)::DATE AS month_start, currency, sum(amount)::DECIMAL(24, 2) AS local_amount,
           sum(usd)::DECIMAL(24, 2) AS gross_usd, gross_usd::DOUBLE / local_amount::DOUBLE AS mean_rate
    FROM priced_payments WHERE amount > 0 GROUP BY month_start, currency
)
SELECT m.*, (m.local_amount - b.local_amount) * b.mean_rate AS sales_effect,
       m.local_amount * (m.mean_rate - b.mean_rate) AS rate_effect
FROM months m LEFT JOIN months b ON b.currency = m.currency AND b.month_start + INTERVAL 1 MONTH = m.month_start
