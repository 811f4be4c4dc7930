WITH page_views AS (
    SELECT coalesce(country_code, 'unknown') AS country, page, device_id FROM log_events WHERE page IS NOT NULL
),
ranks AS (
    SELECT country, page,
           least(row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, page), 11)::INT AS page_rank
    FROM page_views
    GROUP BY country, page
)
SELECT country, page_rank, CASE WHEN page_rank <= 10 THEN min(page) END AS page, count(*) AS event_count,
       count(DISTINCT device_id) AS devices, count(*) / sum(count(*)) OVER (PARTITION BY country) AS country_share
FROM page_views JOIN ranks USING (country, page)
GROUP BY country, page_rank
