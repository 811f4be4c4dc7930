SELECT event_ts::DATE AS event_day, platform, count(*) AS event_count,
       avg((received_ts <= event_ts + INTERVAL 1 MINUTE)::INT) AS within_minute,
       avg((received_ts <= event_ts + INTERVAL 1 HOUR)::INT) AS within_hour,
       avg((received_ts <= event_ts + INTERVAL 1 DAY)::INT) AS within_day,
       avg((received_ts <= event_ts + INTERVAL 3 DAY)::INT) AS within_3_days
FROM timely_events GROUP BY ALL
