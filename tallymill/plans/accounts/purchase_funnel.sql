WITH steps AS (
    SELECT account_id, event_ts, clean_name, row_number() OVER (ORDER BY event_ts, event_id) AS place
    FROM timely_events WHERE account_id IS NOT NULL
)
SELECT date_trunc('week', v.event_ts)::DATE AS week_start, count(DISTINCT v.account_id) AS viewed,
       count(DISTINCT v.account_id) FILTER (c.event_ts <= v.event_ts + INTERVAL 24 HOUR) AS carted,
       count(DISTINCT v.account_id) FILTER (k.event_ts <= v.event_ts + INTERVAL 24 HOUR) AS checked_out,
       checked_out / viewed AS conversion_rate
FROM (FROM steps WHERE clean_name = 'product_view') v
ASOF LEFT JOIN (FROM steps WHERE clean_name = 'cart_add') c ON c.account_id = v.account_id AND c.place > v.place
ASOF LEFT JOIN (FROM steps WHERE clean_name = 'checkout') k ON k.account_id = v.account_id AND k.place > c.place
GROUP BY 1
