SELECT p.payment_id, account_id, p.paid_ts, product_id, amount, currency, e.payment_id AS repeats_id,
       epoch(p.paid_ts - e.paid_ts) AS seconds_later
FROM account_purchases p JOIN account_purchases e USING (account_id, product_id, amount, currency)
WHERE (e.paid_ts, e.payment_id) < (p.paid_ts, p.payment_id) AND p.paid_ts <= e.paid_ts + INTERVAL 2 MINUTE
QUALIFY row_number() OVER (PARTITION BY p.payment_id ORDER BY e.paid_ts DESC, e.payment_id DESC) = 1
