WITH zoned AS (
    SELECT account_id, event_ts, coalesce(z.name, 'UTC') AS time_zone
    FROM timely_events
    LEFT JOIN accounts a USING (account_id)
    LEFT JOIN pg_timezone_names() z ON z.name = a.time_zone AND z.name LIKE '%/%' AND z.name NOT LIKE 'SystemV/%'
    WHERE account_id IS NOT NULL
)
SELECT time_zone, isodow(local_ts)::INT AS local_weekday, hour(local_ts)::INT AS local_hour, count(*) AS event_count,
       count(DISTINCT account_id) AS active_accounts,
       count(*) / sum(count(*)) OVER (PARTITION BY time_zone) AS zone_share
FROM (SELECT *, timezone(time_zone, timezone('UTC', event_ts)) AS local_ts FROM zoned)
GROUP BY 1, 2, 3
