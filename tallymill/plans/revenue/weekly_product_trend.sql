WITH sales AS (
    SELECT product_id, date_trunc('week', paid_ts)::DATE AS week_start, sum(usd) AS usd
    FROM priced_payments WHERE product_id IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT product_id, unnest(generate_series(first_week, last_week, INTERVAL 7 DAY))::DATE AS week_start
    FROM (SELECT product_id, min(week_start) AS first_week, max(max(week_start)) OVER () AS last_week
          FROM sales GROUP BY product_id)
)
SELECT product_id, week_start, coalesce(usd, 0)::DECIMAL(24, 2) AS net_usd,
       (net_usd - lag(net_usd) OVER timeline)::DECIMAL(24, 2) AS change_usd,
       avg(net_usd) OVER (timeline ROWS 3 PRECEDING) AS moving_avg_usd,
       (sum(net_usd) OVER timeline)::DECIMAL(24, 2) AS running_usd
FROM grid LEFT JOIN sales USING (product_id, week_start)
WINDOW timeline AS (PARTITION BY product_id ORDER BY week_start)
