SELECT account_id, a.signup_ts,
       if(c.change_id IS NULL, a.plan_name, c.plan_name) AS plan_name,
       if(c.change_id IS NULL, a.country, c.country) AS country,
       coalesce(c.changed_ts, a.signup_ts) AS updated_ts
FROM accounts a
FULL JOIN last_changes c USING (account_id)
WHERE c.op IS DISTINCT FROM 'delete'
