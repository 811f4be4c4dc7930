WITH marked AS (
    SELECT *, coalesce(event_ts > lag(event_ts) OVER timeline + INTERVAL 30 MINUTE, true) AS opens
    FROM timely_events WHERE account_id IS NOT NULL
    WINDOW timeline AS (PARTITION BY account_id ORDER BY event_ts, event_id)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY account_id ORDER BY event_ts, event_id) AS session_no
    FROM marked
)
SELECT account_id, session_no, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS event_count,
       first(page ORDER BY event_ts, event_id) AS entry_page, last(page ORDER BY event_ts, event_id) AS exit_page,
       bool_or(clean_name = 'checkout') AS checked_out
FROM numbered
GROUP BY account_id, session_no
