SELECT date_trunc('week', event_ts)::DATE AS week_start,
       if(account_id IS NULL, 'signed_out', coalesce(a.channel, 'unknown')) AS channel,
       count(*) FILTER (clean_name = 'page_view') AS page_views,
       count(*) FILTER (clean_name = 'search') AS searches,
       count(*) FILTER (clean_name = 'product_view') AS product_views,
       count(*) FILTER (clean_name = 'cart_add') AS cart_adds,
       count(*) FILTER (clean_name = 'checkout') AS checkouts,
       count(*) FILTER (clean_name = 'error') AS error_count,
       count(*) - page_views - searches - product_views - cart_adds - checkouts - error_count AS other_count,
       count(*) AS event_count
FROM timely_events LEFT JOIN accounts a USING (account_id)
GROUP BY 1, 2
