WITH flagged AS (
    SELECT flags, clean_name = 'error' AS is_error FROM log_events WHERE flags IS NOT NULL
),
counts AS (
    SELECT flag_name, count(*) AS events_on, count(*) FILTER (is_error) AS errors_on,
           (SELECT count(*) FROM flagged) - events_on AS events_off,
           (SELECT count(*) FROM flagged WHERE is_error) - errors_on AS errors_off
    FROM (SELECT unnest(list_distinct(flags)) AS flag_name, is_error FROM flagged)
    WHERE flag_name IS NOT NULL
    GROUP BY flag_name
)
SELECT *, (errors_on / events_on) / (nullif(errors_off, 0) / events_off) AS risk_ratio FROM counts
