WITH subjects AS (
    SELECT experiment, account_id, min(arm) AS arm, min(exposed_ts) AS exposed_ts
    FROM exposures WHERE account_id IS NOT NULL AND arm IS NOT NULL
    GROUP BY experiment, account_id HAVING count(DISTINCT arm) = 1
),
counted AS (
    SELECT experiment, arm,
           count(*) FILTER (paid_ts >= exposed_ts - INTERVAL 28 DAY AND paid_ts < exposed_ts) AS x,
           count(*) FILTER (paid_ts >= exposed_ts AND paid_ts < exposed_ts + INTERVAL 14 DAY) AS y
    FROM subjects LEFT JOIN account_purchases USING (account_id) GROUP BY experiment, arm, account_id
),
centred AS (
    SELECT *, x - avg(x) OVER in_arm AS dx, y - avg(y) OVER in_arm AS dy
    FROM counted WINDOW in_arm AS (PARTITION BY experiment, arm)
),
fitted AS (
    SELECT *, coalesce(sum(dx * dy) OVER whole / nullif(sum(dx * dx) OVER whole, 0), 0) AS slope,
           x - avg(x) OVER whole AS head_start
    FROM centred WINDOW whole AS (PARTITION BY experiment)
),
arms AS (
    SELECT experiment, arm, count(*) AS account_count, avg(x) AS mean_before, avg(y) AS mean_after, slope,
           avg(y - slope * head_start) AS adjusted_mean, var_samp(y - slope * head_start) AS adjusted_variance
    FROM fitted GROUP BY experiment, arm, slope
)
SELECT a.*, a.adjusted_mean - c.adjusted_mean AS mean_diff,
       mean_diff / nullif(sqrt(a.adjusted_variance / a.account_count + c.adjusted_variance / c.account_count), 0)
           AS t_stat
FROM arms a LEFT JOIN arms c ON c.experiment = a.experiment AND c.arm = 'control' AND a.arm <> 'control'
