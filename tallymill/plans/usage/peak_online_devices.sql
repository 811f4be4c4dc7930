WITH pings AS (
    SELECT device_id, event_ts, event_ts + INTERVAL 5 MINUTE AS offline_ts
    FROM timely_events WHERE device_id IS NOT NULL
),
levels AS (
    SELECT instant, count(DISTINCT device_id) AS online
    FROM (SELECT event_ts AS instant FROM pings UNION SELECT offline_ts::DATE::TIMESTAMP FROM pings)
    JOIN pings ON event_ts <= instant AND instant < offline_ts
    GROUP BY instant
)
SELECT instant::DATE AS report_day, online AS peak_devices, instant AS peak_ts
FROM levels
QUALIFY row_number() OVER (PARTITION BY instant::DATE ORDER BY online DESC, instant) = 1
