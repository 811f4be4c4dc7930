WITH facts AS (
    SELECT coalesce((
               SELECT arg_max(t.campaign, (event_ts, event_id)) FROM campaign_touches t
               WHERE t.account_id = p.account_id AND event_ts BETWEEN paid_ts - INTERVAL 7 DAY AND paid_ts
           ), '(none)') AS campaign, usd
    FROM priced_payments p WHERE amount > 0
    UNION ALL BY NAME
    SELECT lower(campaign) AS campaign, arg_max(cost_usd, (reported_ts, spend_id)) FILTER (cost_usd IS NOT NULL) AS cost
    FROM campaign_spend WHERE campaign IS NOT NULL
    GROUP BY lower(campaign), spend_date
)
SELECT campaign, count(usd) AS payment_count, coalesce(sum(usd), 0)::DECIMAL(24, 2) AS revenue_usd,
       coalesce(sum(cost), 0)::DECIMAL(24, 2) AS cost_usd,
       revenue_usd::DOUBLE / nullif(cost_usd, 0)::DOUBLE AS return_ratio
FROM facts
GROUP BY campaign
