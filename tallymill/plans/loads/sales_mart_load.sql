WITH RECURSIVE grouped(node_id, group_id) AS (
    SELECT node_id, node_id FROM product_tree WHERE parent_id IS NULL
    UNION ALL
    SELECT child.node_id, group_id FROM product_tree child JOIN grouped ON child.parent_id = grouped.node_id
),
entries AS (
    SELECT * FROM (
        SELECT account_id, signup_ts AS entry_ts, NULL AS change_id, true AS is_open, plan_name, country FROM accounts
        UNION ALL
        SELECT account_id, changed_ts, change_id, op = 'upsert', plan_name, country
        FROM account_changes WHERE op IN ('upsert', 'delete')
    )
    QUALIFY row_number() OVER (PARTITION BY account_id, entry_ts ORDER BY change_id DESC NULLS LAST) = 1
)
SELECT payment_id, paid_ts::DATE AS paid_day, p.account_id,
       CASE WHEN p.account_id IS NULL THEN 'guest' WHEN is_open THEN 'open' WHEN NOT is_open THEN 'closed'
            ELSE 'unknown' END AS account_state,
       if(is_open, plan_name, NULL) AS plan_name, if(is_open, nullif(upper(trim(country, ' ')), ''), NULL) AS country,
       product_id, title AS product_title, group_id, usd::DECIMAL(24, 2) AS amount_usd
FROM valued_payments p
ASOF LEFT JOIN entries e ON e.account_id = p.account_id AND entry_ts <= paid_ts
LEFT JOIN product_tree ON product_tree.node_id = product_id
LEFT JOIN grouped ON grouped.node_id = product_id
