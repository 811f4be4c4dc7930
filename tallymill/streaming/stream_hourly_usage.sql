SELECT date_trunc('hour', event_ts) AS hour_start, clean_name AS event_name, count(*) AS event_count,
       count(account_id) AS signed_in_events, avg(response_ms) FILTER (response_ms >= 0) AS mean_response_ms
FROM timely_events
GROUP BY 1, 2
