WITH credits AS (
    SELECT event_id, usd, 1 / count(*) OVER (PARTITION BY payment_id) AS share
    FROM priced_payments JOIN campaign_touches USING (account_id)
    WHERE amount > 0 AND event_ts BETWEEN paid_ts - INTERVAL 7 DAY AND paid_ts
)
SELECT campaign, count(DISTINCT t.event_id) AS touches, count(DISTINCT c.event_id) AS assisting_touches,
       coalesce(sum(share), 0) AS credited_purchases, coalesce(sum(share * usd), 0) AS credited_usd
FROM campaign_touches t LEFT JOIN credits c ON c.event_id = t.event_id GROUP BY campaign
