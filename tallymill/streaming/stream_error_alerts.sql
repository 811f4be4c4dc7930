WITH windowed AS (
    SELECT platform, clean_name,
           time_bucket(INTERVAL 15 MINUTE, event_ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM timely_events
)
SELECT window_start, platform, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS event_count,
       count(*) FILTER (clean_name = 'error') AS error_count, error_count / event_count AS error_rate
FROM windowed
GROUP BY window_start, platform
HAVING error_count >= 2 AND 5 * error_count >= event_count
