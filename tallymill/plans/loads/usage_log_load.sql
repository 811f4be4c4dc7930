SELECT event_id, event_ts::DATE AS event_day, account_id, device_id, clean_name AS event_name,
       coalesce(country_code, 'unknown') AS country, platform, page, copies,
       CASE WHEN event_ts IS NULL THEN 'no_time'
            WHEN event_ts > received_ts + INTERVAL 10 MINUTE THEN 'future'
            WHEN event_ts < received_ts - INTERVAL 7 DAY THEN 'stale'
            ELSE 'ok' END AS verdict
FROM log_events
JOIN (SELECT event_id, count(*) AS copies FROM usage_log GROUP BY event_id) USING (event_id)
