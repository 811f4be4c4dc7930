WITH active AS (
    SELECT DISTINCT account_id, event_ts::DATE AS active_day FROM timely_events WHERE account_id IS NOT NULL
)
SELECT report_day,
       count(DISTINCT account_id) FILTER (active_day = report_day) AS active_1d,
       count(DISTINCT account_id) FILTER (active_day > report_day - 7) AS active_7d,
       count(DISTINCT account_id) AS active_28d, active_1d / nullif(active_28d, 0) AS stickiness
FROM (SELECT unnest(generate_series(min(active_day), max(active_day), INTERVAL 1 DAY))::DATE AS report_day FROM active)
LEFT JOIN active ON active_day BETWEEN report_day - 27 AND report_day
GROUP BY report_day
