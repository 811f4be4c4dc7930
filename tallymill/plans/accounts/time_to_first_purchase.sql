WITH waits AS (
    SELECT coalesce(channel, 'unknown') AS channel,
           (SELECT min(paid_ts)::DATE FROM account_purchases p WHERE p.account_id = a.account_id) AS bought_on,
           signup_ts::DATE AS signup_day, last_day
    FROM accounts a, (SELECT min(paid_ts)::DATE AS first_day, max(paid_ts)::DATE AS last_day FROM payments)
    WHERE signup_ts::DATE BETWEEN first_day AND last_day
),
exits AS (
    SELECT channel, bought_on, greatest(coalesce(bought_on, last_day) - signup_day, 0)::INT AS day_index FROM waits
),
days AS (
    SELECT channel, day_index,
           (SELECT count(*) FROM exits o WHERE o.channel = e.channel AND o.day_index >= e.day_index) AS waiting,
           count(bought_on) AS first_buyers
    FROM exits e GROUP BY channel, day_index
)
SELECT *, 1 - product(1 - first_buyers / waiting) OVER (PARTITION BY channel ORDER BY day_index) AS bought_share
FROM days
