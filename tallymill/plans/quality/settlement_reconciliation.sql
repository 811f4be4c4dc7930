WITH entries AS (
    SELECT provider_ref, currency, amount, NULL::DECIMAL(12, 2) AS gross FROM settled_payments
    WHERE provider_ref IS NOT NULL AND amount IS NOT NULL AND currency IS NOT NULL
    UNION ALL
    SELECT fields[1], fields[3], NULL, fields[4]::DECIMAL(12, 2)
    FROM (SELECT DISTINCT line, fields FROM judged_lines WHERE verdict = 'ok')
)
SELECT provider_ref, count(amount) AS ledger_count, count(gross) AS provider_count,
       sum(amount)::DECIMAL(24, 2) AS ledger_amount, sum(gross)::DECIMAL(24, 2) AS provider_amount,
       CASE WHEN provider_count = 0 THEN 'ledger_only'
            WHEN ledger_count = 0 THEN 'provider_only'
            WHEN ledger_count > 1 OR provider_count > 1 THEN 'duplicate'
            WHEN count(DISTINCT currency) > 1 THEN 'currency_differs'
            WHEN ledger_amount <> provider_amount THEN 'amount_differs'
            ELSE 'matched' END AS outcome
FROM entries
GROUP BY provider_ref
