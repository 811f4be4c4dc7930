WITH watched AS (
    SELECT date_trunc('week', received_ts)::DATE AS week_start, coalesce(country_code, 'unknown') AS country,
           platform, coalesce(client.app_version, 'unknown') AS app_version, clean_name AS event_name
    FROM log_events
),
shares AS (
    SELECT week_start, column_name, value, count(*) / sum(count(*)) OVER (PARTITION BY week_start, column_name) AS share
    FROM watched UNPIVOT (value FOR column_name IN (country, platform, app_version, event_name))
    GROUP BY week_start, column_name, value
),
earlier AS (
    SELECT week_start + 7 AS week_start, column_name, value, share AS share_before FROM shares
),
shifts AS (
    SELECT week_start, column_name, value, coalesce(share, 0) - coalesce(share_before, 0) AS shift
    FROM shares FULL JOIN earlier USING (week_start, column_name, value)
    WHERE week_start IN (SELECT week_start FROM shares INTERSECT SELECT week_start FROM earlier)
)
SELECT week_start, column_name, sum(abs(shift)) / 2 AS moved_share,
       first(value ORDER BY round(abs(shift), 12) DESC, value) AS top_value,
       first(shift ORDER BY round(abs(shift), 12) DESC, value) AS top_shift
FROM shifts GROUP BY week_start, column_name
