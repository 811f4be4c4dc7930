WITH RECURSIVE lineage(account_id, root_id, ancestors) AS (
    SELECT account_id, account_id, []::BIGINT[] FROM accounts a
    WHERE NOT EXISTS (SELECT 1 FROM accounts r WHERE r.account_id = a.referrer_id)
    UNION ALL
    SELECT a.account_id, root_id, list_append(ancestors, l.account_id)
    FROM lineage l JOIN accounts a ON a.referrer_id = l.account_id
),
families AS (
    SELECT account_id, count(*) AS members FROM (SELECT unnest(ancestors) AS account_id FROM lineage) GROUP BY ALL
)
SELECT account_id, root_id, len(ancestors)::INT AS chain_depth,
       CASE WHEN root_id IS NOT NULL THEN coalesce(members, 0) END AS descendants, root_id IS NULL AS looped
FROM accounts LEFT JOIN lineage USING (account_id) LEFT JOIN families USING (account_id)
