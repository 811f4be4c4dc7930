WITH buyers AS (
    SELECT account_id, (max(max(paid_ts::DATE)) OVER () - max(paid_ts::DATE))::INT AS recency_days,
           count(*) AS payment_count, sum(usd)::DECIMAL(24, 2) AS spent_usd
    FROM priced_payments WHERE amount > 0 AND account_id IS NOT NULL
    GROUP BY account_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY payment_count) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spent_usd) - 1) // count(*) OVER ())::INT AS money_score
FROM buyers
