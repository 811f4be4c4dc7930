WITH releases AS (
    SELECT platform, client.app_version AS app_version, min(event_ts)::DATE AS first_day, count(*) AS event_count,
           count(*) FILTER (clean_name = 'error') AS error_count, error_count / event_count AS error_rate
    FROM timely_events GROUP BY 1, 2
),
paired AS (
    SELECT *, CASE WHEN regexp_matches(app_version, '[0-9]') THEN lag(releases) OVER by_version END AS was
    FROM releases
    WINDOW by_version AS (
        PARTITION BY platform, regexp_matches(app_version, '[0-9]')
        ORDER BY [(length(ltrim(n, '0')), ltrim(n, '0'))
                  FOR n IN split(regexp_extract(app_version, '[0-9]+(\.[0-9]+)*'), '.')],
                 regexp_extract(app_version, '[0-9]+(?:\.[0-9]+)*([-A-Za-z]?)', 1) = '',
                 app_version
    )
),
pooled AS (
    SELECT *, (error_count + was.error_count) / (event_count + was.event_count) AS p FROM paired
)
SELECT * EXCLUDE (was, p), was.app_version AS previous_version,
       (error_rate - was.error_rate) / nullif(sqrt(p * (1 - p) * (1 / event_count + 1 / was.event_count)), 0)
           AS z_score,
       CASE WHEN regexp_matches(app_version, '[0-9]') IS NOT TRUE THEN 'unordered' WHEN was IS NULL THEN 'first'
            WHEN z_score > 3 THEN 'worse' WHEN z_score < -3 THEN 'better' ELSE 'same' END AS verdict
FROM pooled
