WITH due AS (
    SELECT account_id FROM last_changes
    WHERE op = 'delete' AND changed_ts <= (SELECT max(received_ts) FROM account_changes) - INTERVAL 30 DAY
),
own_devices AS (
    SELECT device_id FROM usage_log WHERE account_id IN (FROM due)
    EXCEPT
    SELECT device_id FROM usage_log WHERE account_id IS NOT NULL AND account_id NOT IN (FROM due)
),
judged(table_name, account_id, removed, masked) AS (
    SELECT 'accounts', account_id, account_id IN (FROM due), referrer_id IN (FROM due) FROM accounts
    UNION ALL
    SELECT 'account_changes', account_id, account_id IN (FROM due), false FROM account_changes
    UNION ALL
    SELECT 'usage_log', account_id,
           account_id IN (FROM due) OR account_id IS NULL AND device_id IN (FROM own_devices), false
    FROM usage_log
    UNION ALL
    SELECT 'exposures', account_id, account_id IN (FROM due), false FROM exposures
    UNION ALL
    SELECT 'payments', if(account_id IN (FROM due), NULL, account_id), false, account_id IN (FROM due) FROM payments
)
SELECT name AS table_name, count(judged.table_name) AS rows_read, count(*) FILTER (removed) AS rows_removed,
       count(*) FILTER (masked AND removed IS NOT TRUE) AS rows_masked, rows_read - rows_removed AS rows_kept,
       count(DISTINCT account_id) FILTER (removed IS NOT TRUE) AS accounts_kept
FROM (VALUES ('accounts'), ('account_changes'), ('usage_log'), ('exposures'), ('payments')) AS erased(name)
LEFT JOIN judged ON judged.table_name = name GROUP BY 1
