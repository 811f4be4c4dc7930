SELECT grouping(month_start, country, platform)::INT AS total_level, month_start, country, platform,
       count(*) AS event_count, count(DISTINCT account_id) AS active_accounts, count(DISTINCT device_id) AS devices
FROM (
    SELECT date_trunc('month', event_ts)::DATE AS month_start, country_code AS country, client.platform AS platform,
           account_id, device_id
    FROM timely_events
)
GROUP BY CUBE (month_start, country, platform)
HAVING count(*) > 0
