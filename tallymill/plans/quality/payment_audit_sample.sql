SELECT payment_id, date_trunc('month', paid_ts)::DATE AS month_start, currency, amount,
       count(*) OVER stratum AS stratum_size, stratum_size / least(stratum_size, 25) AS sample_weight
FROM settled_payments
WINDOW stratum AS (PARTITION BY date_trunc('month', paid_ts), currency)
QUALIFY row_number() OVER (stratum ORDER BY sha256(payment_id::VARCHAR), payment_id) <= 25
