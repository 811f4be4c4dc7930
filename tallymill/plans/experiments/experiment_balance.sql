WITH subjects AS (
    SELECT experiment, if(count(DISTINCT arm) = 1, min(arm), NULL) AS only_arm
    FROM exposures WHERE account_id IS NOT NULL AND arm IS NOT NULL GROUP BY experiment, account_id
),
sizes AS (
    SELECT experiment, nullif(count(only_arm), 0) AS size, count(*) - count(only_arm) AS mixed,
           avg(size) OVER (PARTITION BY experiment) AS expected
    FROM subjects GROUP BY experiment, only_arm
)
SELECT experiment, count(size) AS arms, coalesce(sum(size), 0)::BIGINT AS account_count,
       sum(mixed)::BIGINT AS mixed_accounts, min(size) AS smallest_arm, max(size) AS largest_arm,
       if(arms > 1, sum((size - expected) ** 2 / expected), NULL) AS chi_square,
       arms > 1 AND chi_square > (arms - 1) * (1 - 2 / (9 * (arms - 1)) + 3.09 * sqrt(2 / abs(9 * (arms - 1)))) ** 3
           AS suspect
FROM sizes GROUP BY experiment
