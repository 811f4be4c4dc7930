SELECT account_id, count(*) AS payment_count, max(paid_ts) AS last_paid_ts,
       (SELECT max(received_ts) FROM usage_log l WHERE l.account_id = p.account_id) AS last_seen_ts
FROM settled_payments p
SEMI JOIN accounts USING (account_id)
ANTI JOIN (FROM last_changes WHERE op = 'delete') USING (account_id)
ANTI JOIN (FROM usage_log WHERE received_ts > (SELECT max(received_ts) - INTERVAL 30 DAY FROM usage_log))
    USING (account_id)
WHERE amount > 0
GROUP BY account_id
