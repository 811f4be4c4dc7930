WITH
log_events AS (
    SELECT *,
           coalesce(nullif(lower(trim(event_name, ' ')), ''), 'unknown') AS clean_name,
           nullif(upper(trim(country, ' ')), '') AS country_code,
           coalesce(client.platform, 'unknown') AS platform,
           nullif(regexp_extract(url, '^[^?#]*'), '') AS page
    FROM (SELECT DISTINCT * FROM usage_log)
),
timely_events AS (
    SELECT * FROM log_events
    WHERE event_ts BETWEEN received_ts - INTERVAL 7 DAY AND received_ts + INTERVAL 10 MINUTE
),
campaign_touches AS (
    SELECT account_id, event_ts, event_id, regexp_extract(url, '^[^?#]*\?([^#]*)', 1) AS query,
           lower(regexp_extract(query, '(?:^|&)utm_campaign=([^&]*)', 1)) AS campaign
    FROM log_events WHERE campaign <> '' AND account_id IS NOT NULL AND event_ts IS NOT NULL
),
settled_payments AS (
    SELECT DISTINCT * FROM payments WHERE status = 'settled'
),
account_purchases AS (
    SELECT * FROM settled_payments WHERE amount > 0 AND account_id IS NOT NULL
),
valued_payments AS (
    SELECT p.*,
           round(amount::DECIMAL(24, 2) * CASE WHEN currency = 'USD' THEN 1 ELSE (
               SELECT arg_max(usd_rate, rate_date) FROM fx_rates r
               WHERE r.currency = p.currency AND rate_date <= paid_ts::DATE AND usd_rate IS NOT NULL
           ) END::DECIMAL(12, 6), 2) AS usd
    FROM settled_payments p
),
priced_payments AS (
    SELECT * FROM valued_payments WHERE usd IS NOT NULL
),
plan_entries AS (
    SELECT * FROM (
        SELECT account_id, signup_ts AS entry_ts, NULL AS change_id, false AS closed, plan_name FROM accounts
        UNION ALL
        SELECT account_id, changed_ts, change_id, op = 'delete', plan_name
        FROM account_changes WHERE op IN ('upsert', 'delete')
    )
    QUALIFY row_number() OVER (PARTITION BY account_id, entry_ts ORDER BY change_id DESC NULLS LAST) = 1
),
last_changes AS (
    SELECT * FROM account_changes WHERE op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_ts DESC, change_id DESC) = 1
),
judged_lines AS (
    SELECT *,
           CASE WHEN trim(line, ' ') = '' THEN 'blank'
                WHEN starts_with(line, 'provider_ref,') THEN 'header'
                WHEN NOT regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){6}') THEN 'malformed'
                WHEN fields[1] <> ''
                     AND regexp_full_match(fields[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND try_cast(fields[2] AS DATE) >= DATE '0001-01-01'
                     AND regexp_full_match(fields[3], '[A-Z]{3}')
                     AND regexp_full_match(fields[4], '-?[0-9]{1,10}\.[0-9]{2}')
                     AND regexp_full_match(fields[5], '-?[0-9]{1,10}\.[0-9]{2}') THEN 'ok'
                ELSE 'bad_value' END AS verdict
    FROM (
        SELECT *, [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
                   FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
        FROM settlement_lines
    )
)
