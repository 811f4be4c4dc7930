WITH totals AS (
    SELECT date_trunc('month', paid_ts)::DATE AS month_start,
           coalesce(nullif(upper(trim(a.country, ' ')), ''), 'unknown') AS country,
           count(*) AS payment_count, count(*) - count(usd) AS unpriced,
           coalesce(sum(usd) FILTER (usd > 0), 0)::DECIMAL(24, 2) AS gross_usd,
           coalesce(sum(usd) FILTER (usd < 0), 0)::DECIMAL(24, 2) AS refund_usd,
           coalesce(sum(usd), 0)::DECIMAL(24, 2) AS net_usd
    FROM valued_payments LEFT JOIN accounts a USING (account_id)
    GROUP BY 1, 2
)
SELECT t.*,
       t.net_usd::DOUBLE / nullif(sum(t.net_usd) OVER (PARTITION BY t.month_start), 0)::DOUBLE AS month_share,
       (t.net_usd - p.net_usd)::DOUBLE / nullif(abs(p.net_usd), 0)::DOUBLE AS growth
FROM totals t
LEFT JOIN totals p ON p.country = t.country AND p.month_start + INTERVAL 1 MONTH = t.month_start
