WITH failures AS (
    SELECT *, epoch((
               SELECT min(paid_ts) FROM account_purchases p
               WHERE p.account_id = f.account_id AND p.product_id = f.product_id
                 AND p.paid_ts BETWEEN f.paid_ts AND f.paid_ts + INTERVAL 3 DAY
           ) - paid_ts) AS seconds
    FROM (SELECT DISTINCT * FROM payments) f
    WHERE status = 'failed' AND amount > 0 AND account_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT date_trunc('week', paid_ts)::DATE AS week_start, currency, count(*) AS failures, count(seconds) AS recovered,
       count(seconds) / count(*) AS recovery_rate, avg(seconds) AS mean_recovery_seconds,
       sum(if(seconds IS NULL, amount, 0))::DECIMAL(24, 2) AS unrecovered_amount
FROM failures GROUP BY week_start, currency
