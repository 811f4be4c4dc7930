WITH counts AS (
    SELECT coalesce(country_code, 'unknown') AS country, date_trunc('hour', received_ts) AS hour_start, count(*) AS n
    FROM log_events
    GROUP BY 1, 2
),
grid AS (
    SELECT country, unnest((SELECT generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR) FROM counts))
           AS hour_start
    FROM (SELECT DISTINCT country FROM counts)
),
hours AS (
    SELECT country, hour_start, coalesce(n, 0) AS event_count,
           list(coalesce(n, 0)) OVER (
               PARTITION BY country, hour(hour_start) ORDER BY hour_start ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING
           ) AS history
    FROM grid LEFT JOIN counts USING (country, hour_start)
),
baselines AS (
    SELECT *, CASE WHEN len(history) = 14 THEN list_median(history) END::DOUBLE AS baseline FROM hours
),
spreads AS (
    SELECT * EXCLUDE (history), list_median([abs(n - baseline) FOR n IN history]) AS spread FROM baselines
)
SELECT *,
       CASE WHEN baseline IS NULL THEN 'no_history'
            WHEN event_count - baseline > 5 * greatest(spread, 1) THEN 'spike'
            WHEN baseline - event_count > 5 * greatest(spread, 1) THEN 'drop'
            ELSE 'normal' END AS verdict
FROM spreads
