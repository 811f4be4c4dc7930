SELECT platform, clean_name AS event_name, count(*) AS event_count,
       quantile_cont(response_ms::DOUBLE, 0.5) AS p50_ms, quantile_cont(response_ms::DOUBLE, 0.95) AS p95_ms,
       quantile_cont(response_ms::DOUBLE, 0.99) AS p99_ms,
       avg(response_ms) AS mean_ms, stddev_samp(response_ms) AS stddev_ms, max(response_ms) AS max_ms
FROM log_events
WHERE response_ms >= 0
GROUP BY platform, clean_name
