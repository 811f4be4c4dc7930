WITH turns AS (
    SELECT * FROM plan_entries
    WINDOW timeline AS (PARTITION BY account_id ORDER BY entry_ts)
    QUALIFY lag(closed) OVER timeline IS DISTINCT FROM closed
         OR lag(plan_name) OVER timeline IS DISTINCT FROM plan_name
)
SELECT account_id, entry_ts AS valid_from, valid_to, plan_name, valid_to IS NULL AS is_current
FROM (SELECT *, lead(entry_ts) OVER (PARTITION BY account_id ORDER BY entry_ts) AS valid_to FROM turns)
WHERE NOT closed
