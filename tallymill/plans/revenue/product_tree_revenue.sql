WITH RECURSIVE paths(product_id, node_id) AS (
    SELECT node_id, node_id FROM product_tree
    UNION
    SELECT product_id, parent_id FROM paths JOIN product_tree USING (node_id)
)
SELECT node_id, count(usd) AS payment_count, count(DISTINCT account_id) AS buyers,
       coalesce(sum(usd), 0)::DECIMAL(24, 2) AS net_usd,
       coalesce(sum(usd) FILTER (product_id = node_id), 0)::DECIMAL(24, 2) AS own_usd
FROM product_tree
JOIN paths USING (node_id)
LEFT JOIN priced_payments USING (product_id)
GROUP BY node_id
