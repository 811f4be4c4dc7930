SELECT date_trunc('hour', received_ts) AS hour_start, coalesce(client.platform, 'unknown') AS platform,
       count(*) AS delivered_rows,
       count(*) FILTER (event_ts < received_ts - INTERVAL 1 HOUR AND event_ts >= received_ts - INTERVAL 7 DAY)
           AS late_rows,
       count(*) FILTER (event_ts < received_ts - INTERVAL 7 DAY) AS stale_rows,
       count(*) FILTER (event_ts > received_ts + INTERVAL 10 MINUTE) AS future_rows,
       count(*) FILTER (event_ts IS NULL) AS timeless_rows
FROM usage_log GROUP BY ALL
