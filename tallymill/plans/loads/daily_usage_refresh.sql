SELECT event_ts::DATE AS event_day, platform, count(*) AS event_count,
       count(DISTINCT device_id) AS devices, count(DISTINCT account_id) AS active_accounts,
       count(*) FILTER (received_ts::DATE > event_ts::DATE) AS late_events, max(received_ts) AS last_received_ts
FROM timely_events
GROUP BY ALL
