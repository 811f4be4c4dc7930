WITH subjects AS (
    SELECT experiment, account_id, min(arm) AS arm, min(exposed_ts) AS since
    FROM exposures WHERE account_id IS NOT NULL AND exposures.arm IS NOT NULL
    GROUP BY experiment, account_id HAVING count(DISTINCT exposures.arm) = 1
),
outcomes AS (
    SELECT experiment, arm, (
        SELECT count(*) FROM settled_payments p
        WHERE p.account_id = s.account_id AND amount > 0 AND paid_ts >= since AND paid_ts < since + INTERVAL 14 DAY
    ) AS outcome
    FROM subjects s
),
arms AS (
    SELECT experiment, arm, count(*) AS account_count, count(*) FILTER (outcome > 0) AS converted,
           avg(outcome) AS mean_outcome, var_samp(outcome) AS var_outcome
    FROM outcomes
    GROUP BY experiment, arm
)
SELECT a.*, a.mean_outcome - c.mean_outcome AS mean_diff,
       mean_diff / nullif(sqrt(a.var_outcome / a.account_count + c.var_outcome / c.account_count), 0) AS t_stat
FROM arms a
LEFT JOIN arms c ON c.experiment = a.experiment AND c.arm = 'control' AND a.arm <> 'control'
