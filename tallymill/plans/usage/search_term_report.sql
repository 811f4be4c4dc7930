WITH parsed AS (
    SELECT device_id, CASE WHEN json_valid(props) THEN props END AS body FROM log_events WHERE clean_name = 'search'
),
terms AS (
    SELECT device_id, regexp_replace(trim(lower(body ->> '$.term'), ' '), ' +', ' ', 'g') AS search_term,
           CASE WHEN json_type(body, '$.result.hits') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(body ->> '$.result.hits' AS BIGINT) END AS hits
    FROM parsed
    WHERE json_type(body, '$.term') = 'VARCHAR'
)
SELECT search_term, count(*) AS searches, count(DISTINCT device_id) AS devices,
       count(*) FILTER (hits = 0) AS zero_hit_searches, avg(hits) AS mean_hits
FROM terms
WHERE search_term <> ''
GROUP BY search_term
