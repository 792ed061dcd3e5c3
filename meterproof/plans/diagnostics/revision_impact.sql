-- uses: measured_months, merge_reported_revisions, score_plants
WITH fitted AS (
    SELECT plant_code, count(*) AS n, count(reported) AS n_reported,
           if(min(reported) = max(reported) OR min(measured) = max(measured), 0,
              least(corr(reported, measured) ** 2, 1)) AS fit
    FROM measured_months JOIN merge_reported_revisions USING (plant_code, month)
    GROUP BY plant_code
)
SELECT plant_code, r2 AS r2_before, verdict AS verdict_before,
       if(n_reported = n, fit, NULL) AS r2_after,
       CASE WHEN n IS NULL THEN 'undefined'
            WHEN n_reported < n THEN 'pending'
            WHEN fit >= 0.5 THEN 'confirmed'
            ELSE 'issue' END AS verdict_after,
       verdict <> verdict_after AS has_moved
FROM score_plants LEFT JOIN fitted USING (plant_code)
