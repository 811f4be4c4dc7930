WITH rules(rule_name, checked, failed) AS (
    SELECT 'log_repeat', count(*), count(*) - count(DISTINCT event_id) FROM usage_log
    UNION ALL
    SELECT 'log_no_time', count(*), count(*) FILTER (event_ts IS NULL) FROM usage_log
    UNION ALL
    SELECT 'log_negative_response', count(*), count(*) FILTER (response_ms < 0) FROM usage_log
    UNION ALL
    SELECT 'log_bad_country', count(*), count(*) FILTER (country IS NULL OR NOT regexp_full_match(country, '[A-Z]{2}'))
    FROM usage_log
    UNION ALL
    SELECT 'log_orphan', count(*), count(l.account_id) - count(a.account_id)
    FROM usage_log l LEFT JOIN accounts a ON a.account_id = l.account_id
    UNION ALL
    SELECT 'pay_repeat', count(*), count(*) - count(DISTINCT payment_id) FROM payments
    UNION ALL
    SELECT 'pay_no_amount', count(*), count(*) FILTER (amount IS NULL) FROM payments
    UNION ALL
    SELECT 'pay_orphan', count(*), count(p.account_id) - count(a.account_id)
    FROM payments p LEFT JOIN accounts a ON a.account_id = p.account_id
    UNION ALL
    SELECT 'pay_unknown_product', count(*), count(product_id) - count(node_id)
    FROM payments LEFT JOIN product_tree ON node_id = product_id
    UNION ALL
    SELECT 'pay_shared_ref', count(*), count(*) FILTER (EXISTS (
        SELECT 1 FROM payments other WHERE other.provider_ref = p.provider_ref AND other.payment_id <> p.payment_id))
    FROM payments p
    UNION ALL
    SELECT 'account_orphan', count(*), count(a.referrer_id) - count(referrer.account_id)
    FROM accounts a LEFT JOIN accounts referrer ON referrer.account_id = a.referrer_id
    UNION ALL
    SELECT 'account_self_referral', count(*), count(*) FILTER (referrer_id = account_id) FROM accounts
)
SELECT *, 100 * failed <= checked AS passed FROM rules
