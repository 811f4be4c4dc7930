WITH RECURSIVE links AS (
    SELECT DISTINCT device_id, account_id FROM usage_log WHERE device_id IS NOT NULL AND account_id IS NOT NULL
),
neighbours AS (
    SELECT DISTINCT a.account_id, b.account_id AS neighbour FROM links a JOIN links b USING (device_id)
),
reached(origin, account_id) AS (
    SELECT account_id, account_id FROM neighbours GROUP BY account_id HAVING min(neighbour) = account_id
    UNION
    SELECT origin, neighbour FROM reached JOIN neighbours USING (account_id) WHERE neighbour > origin
),
members AS (
    SELECT device_id, account_id, min(origin) AS group_id FROM links JOIN reached USING (account_id) GROUP BY ALL
),
sizes AS (
    SELECT group_id, count(DISTINCT account_id) AS account_count, count(DISTINCT device_id) AS device_count
    FROM members
    GROUP BY group_id
)
SELECT DISTINCT device_id, group_id, coalesce(account_count, 0) AS group_accounts,
       coalesce(device_count, 1) AS group_devices
FROM (SELECT DISTINCT device_id FROM usage_log WHERE device_id IS NOT NULL)
LEFT JOIN members USING (device_id)
LEFT JOIN sizes USING (group_id)
