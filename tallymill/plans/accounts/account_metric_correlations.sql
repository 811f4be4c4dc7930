WITH metrics AS (
    SELECT account_id, count(event_id) AS events, count(DISTINCT received_ts::DATE) AS active_days,
           count(*) FILTER (clean_name = 'search') AS searches, count(*) FILTER (clean_name = 'error') AS errors,
           (SELECT count(*) FROM settled_payments p WHERE p.account_id = a.account_id AND amount > 0) AS purchases
    FROM accounts a LEFT JOIN log_events USING (account_id)
    GROUP BY account_id
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY metric ORDER BY amount)
              + (count(*) OVER (PARTITION BY metric, amount) - 1) / 2 AS mean_rank
    FROM metrics UNPIVOT (amount FOR metric IN (events, active_days, searches, errors, purchases))
),
listed(metric) AS (VALUES ('events'), ('active_days'), ('searches'), ('errors'), ('purchases'))
SELECT x.metric AS metric_a, y.metric AS metric_b, count(a.account_id) AS account_count,
       nullif(corr(a.amount, b.amount), 'NaN'::DOUBLE) AS pearson,
       nullif(corr(a.mean_rank, b.mean_rank), 'NaN'::DOUBLE) AS spearman
FROM listed x
JOIN listed y ON x.metric < y.metric
LEFT JOIN ranked a ON a.metric = x.metric
LEFT JOIN ranked b ON b.metric = y.metric AND b.account_id = a.account_id
GROUP BY 1, 2
