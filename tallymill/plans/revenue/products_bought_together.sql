WITH bought AS (
    SELECT account_id, product_id, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM settled_payments WHERE amount > 0 AND account_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY account_id, product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS buyers_both,
       a.buyers AS buyers_a, b.buyers AS buyers_b,
       count(*) * (SELECT count(DISTINCT account_id) FROM bought) / (a.buyers * b.buyers) AS lift
FROM bought a JOIN bought b ON a.account_id = b.account_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.buyers, b.buyers
HAVING count(*) >= 2
