WITH entries AS (
    SELECT fields[2]::DATE AS settled_on, fields[3] AS currency, fields[4]::DECIMAL(12, 2) AS amount,
           fields[5]::DECIMAL(12, 2) AS fee,
           (SELECT min(paid_ts)::DATE FROM settled_payments WHERE provider_ref = fields[1]) AS paid_on
    FROM (SELECT DISTINCT line, fields FROM judged_lines WHERE verdict = 'ok')
)
SELECT date_trunc('month', settled_on)::DATE AS month_start, currency, count(*) AS line_count,
       sum(amount)::DECIMAL(24, 2) AS gross, sum(fee)::DECIMAL(24, 2) AS fees,
       sum(fee) / nullif(sum(abs(amount)), 0) AS fee_rate, count(paid_on) AS known_lines,
       avg(settled_on - paid_on) AS mean_days, count(*) FILTER (settled_on - paid_on > 3) AS overdue_lines
FROM entries GROUP BY month_start, currency
