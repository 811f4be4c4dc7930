SELECT line_id, verdict, kept[1] AS provider_ref, kept[2]::DATE AS settled_on, kept[3] AS currency,
       kept[4]::DECIMAL(12, 2) AS gross, kept[5]::DECIMAL(12, 2) AS fee, nullif(kept[6], '') AS memo
FROM (SELECT line_id, verdict, CASE WHEN verdict = 'ok' THEN fields END AS kept FROM judged_lines)
