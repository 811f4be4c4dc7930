WITH steps AS (
    SELECT page, lead(page) OVER timeline AS next_page,
           (epoch_us(lead(event_ts) OVER timeline) - epoch_us(event_ts)) / 1e6 AS wait
    FROM timely_events WHERE device_id IS NOT NULL AND page IS NOT NULL
    WINDOW timeline AS (PARTITION BY device_id ORDER BY event_ts, event_id)
)
SELECT page AS from_page, CASE WHEN wait <= 1800 THEN next_page END AS to_page, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY page) AS move_share,
       avg(wait) FILTER (wait <= 1800) AS mean_seconds
FROM steps
GROUP BY 1, 2
