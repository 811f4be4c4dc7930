SELECT r.payment_id, r.account_id, r.product_id, r.currency, r.paid_ts, r.amount,
       last(e.payment_id ORDER BY e.paid_ts, e.payment_id) FILTER (e.amount > 0) AS purchase_id,
       list_reduce(list(coalesce(e.amount, 0)::DECIMAL(24, 2) ORDER BY e.paid_ts, e.payment_id),
                   lambda balance, paid: greatest(balance + paid, 0), 0::DECIMAL(24, 2))::DECIMAL(24, 2) AS refundable,
       CASE WHEN purchase_id IS NULL THEN 'no_purchase' WHEN -r.amount > refundable THEN 'exceeds' ELSE 'covered' END
           AS verdict
FROM settled_payments r
LEFT JOIN settled_payments e ON e.account_id = r.account_id AND e.product_id = r.product_id
    AND e.currency = r.currency AND (e.paid_ts, e.payment_id) < (r.paid_ts, r.payment_id)
WHERE r.amount < 0 AND r.account_id IS NOT NULL AND r.product_id IS NOT NULL AND r.currency IS NOT NULL
GROUP BY r.payment_id, r.account_id, r.product_id, r.currency, r.paid_ts, r.amount
