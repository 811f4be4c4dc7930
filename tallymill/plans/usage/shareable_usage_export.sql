WITH described AS (
    SELECT event_ts::DATE AS event_day, coalesce(country_code, 'unknown') AS country,
           coalesce(nullif(platform, ''), 'unknown') AS platform, coalesce(page, 'unknown') AS page, device_id
    FROM timely_events
),
by_page AS (
    SELECT *, if(count(DISTINCT device_id) OVER (PARTITION BY event_day, country, platform, page) >= 10, 0, NULL) AS l0
    FROM described
),
by_platform AS (
    SELECT *, if(l0 IS NULL AND count(DISTINCT device_id) OVER (PARTITION BY l0, event_day, country, platform) >= 10,
                 1, l0) AS l1
    FROM by_page
),
by_country AS (
    SELECT *, if(l1 IS NULL AND count(DISTINCT device_id) OVER (PARTITION BY l1, event_day, country) >= 10, 2, l1) AS l2
    FROM by_platform
),
by_day AS (
    SELECT *, if(l2 IS NULL AND count(DISTINCT device_id) OVER (PARTITION BY l2, event_day) >= 10, 3, l2) AS l3
    FROM by_country
),
levelled AS (
    SELECT *, if(l3 IS NULL AND count(DISTINCT device_id) OVER (PARTITION BY l3) >= 10, 4, l3) AS merge_level
    FROM by_day
)
SELECT merge_level, if(merge_level < 4, event_day, NULL) AS event_day, if(merge_level < 3, country, NULL) AS country,
       if(merge_level < 2, platform, NULL) AS platform, if(merge_level < 1, page, NULL) AS page,
       count(*) AS event_count, count(DISTINCT device_id) AS devices
FROM levelled WHERE merge_level IS NOT NULL GROUP BY 1, 2, 3, 4, 5
