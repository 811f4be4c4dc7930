WITH paused AS (
    SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY account_id ORDER BY event_ts, event_id) AS pause
    FROM timely_events WHERE account_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY account_id ORDER BY event_ts, event_id) AS session_no
    FROM paused
),
visits AS (
    SELECT first(page ORDER BY event_ts, event_id) AS entry_page, count(*) AS event_count,
           bool_or(clean_name = 'checkout') AS checked_out
    FROM numbered GROUP BY account_id, session_no
)
SELECT entry_page, count(*) AS sessions, avg(event_count) AS mean_events,
       avg((event_count = 1)::INT) AS bounce_rate, avg(checked_out::INT) AS checkout_rate
FROM visits GROUP BY entry_page
