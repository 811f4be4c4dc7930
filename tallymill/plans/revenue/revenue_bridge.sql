WITH spend AS (
    SELECT account_id, date_trunc('month', paid_ts)::DATE AS month_start, sum(usd) AS spent,
           min(month_start) OVER (PARTITION BY account_id) AS first_month
    FROM priced_payments WHERE amount > 0 AND account_id IS NOT NULL GROUP BY account_id, month_start
),
earlier AS (
    SELECT account_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, spent AS had_spent FROM spend
)
SELECT month_start,
       sum(coalesce(had_spent, 0))::DECIMAL(24, 2) AS previous_usd,
       sum(if(month_start = first_month, spent, 0))::DECIMAL(24, 2) AS new_usd,
       sum(if(month_start > first_month AND had_spent IS NULL, spent, 0))::DECIMAL(24, 2) AS returned_usd,
       sum(greatest(spent - had_spent, 0))::DECIMAL(24, 2) AS grown_usd,
       sum(least(spent - had_spent, 0))::DECIMAL(24, 2) AS shrunk_usd,
       sum(if(spent IS NULL, -had_spent, 0))::DECIMAL(24, 2) AS lost_usd,
       sum(coalesce(spent, 0))::DECIMAL(24, 2) AS current_usd,
       (previous_usd + grown_usd + shrunk_usd + lost_usd) / nullif(previous_usd, 0) AS net_retention
FROM spend FULL JOIN earlier USING (account_id, month_start)
WHERE month_start <= (SELECT max(month_start) FROM spend) GROUP BY month_start
