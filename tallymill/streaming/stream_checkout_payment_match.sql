SELECT event_id, e.account_id, event_ts, payment_id, paid_ts, payment_id IS NULL AS abandoned
FROM timely_events e
LEFT JOIN (FROM settled_payments WHERE amount > 0 AND received_ts <= paid_ts + INTERVAL 7 DAY) p
    ON p.account_id = e.account_id AND paid_ts BETWEEN event_ts AND event_ts + INTERVAL 30 MINUTE
WHERE clean_name = 'checkout' AND e.account_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY paid_ts, payment_id) = 1
