WITH earners AS (
    SELECT account_id, sum(usd)::DECIMAL(24, 2) AS net_usd
    FROM priced_payments WHERE account_id IS NOT NULL
    GROUP BY account_id HAVING sum(usd) > 0
)
SELECT account_id, net_usd, row_number() OVER ranking AS revenue_rank,
       (sum(net_usd) OVER ranking)::DECIMAL(24, 2) AS running_usd,
       running_usd::DOUBLE / (sum(net_usd) OVER ())::DOUBLE AS running_share,
       CASE WHEN running_usd - net_usd < 0.80 * sum(net_usd) OVER () THEN 'A'
            WHEN running_usd - net_usd < 0.95 * sum(net_usd) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM earners
WINDOW ranking AS (ORDER BY net_usd DESC, account_id)
