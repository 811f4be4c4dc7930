WITH marked AS (
    SELECT *, coalesce(event_ts > lag(event_ts) OVER timeline + INTERVAL 30 MINUTE, true) AS opens
    FROM timely_events WHERE device_id IS NOT NULL
    WINDOW timeline AS (PARTITION BY device_id ORDER BY event_ts, event_id)
)
SELECT device_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS event_count,
       count(*) FILTER (clean_name = 'checkout') AS checkouts
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY device_id ORDER BY event_ts) AS session_no FROM marked)
GROUP BY device_id, session_no
