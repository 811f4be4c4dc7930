WITH profiled(column_name) AS (
    VALUES ('device_id'), ('event_name'), ('country'), ('url'), ('props'), ('client.platform'), ('client.app_version')
),
cells(column_name, cell) AS (
    SELECT 'device_id', device_id FROM usage_log
    UNION ALL SELECT 'event_name', event_name FROM usage_log
    UNION ALL SELECT 'country', country FROM usage_log
    UNION ALL SELECT 'url', url FROM usage_log
    UNION ALL SELECT 'props', props FROM usage_log
    UNION ALL SELECT 'client.platform', client.platform FROM usage_log
    UNION ALL SELECT 'client.app_version', client.app_version FROM usage_log
),
tops AS (
    SELECT column_name, cell AS top_value, count(*) AS top_count
    FROM cells WHERE cell IS NOT NULL
    GROUP BY column_name, cell
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, cell) = 1
)
SELECT p.column_name, count(c.column_name) AS row_count, count(c.column_name) - count(cell) AS null_count,
       count(*) FILTER (trim(cell, ' ') = '') AS blank_count, count(DISTINCT cell) AS distinct_count,
       min(length(cell))::INT AS min_length, max(length(cell))::INT AS max_length, top_value, top_count
FROM profiled p
LEFT JOIN cells c ON c.column_name = p.column_name
LEFT JOIN tops t ON t.column_name = p.column_name
GROUP BY ALL
