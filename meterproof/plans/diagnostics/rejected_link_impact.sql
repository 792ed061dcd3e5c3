-- uses: apply_review_findings, build_snapshot, load_reported_series, score_plants
WITH rejected AS (
    SELECT plant_code, location_id FROM apply_review_findings WHERE finding = 'rejected'
), kept AS (
    SELECT plant_code, month, sum(measured) AS measured
    FROM build_snapshot ANTI JOIN rejected USING (plant_code, location_id)
    WHERE measured IS NOT NULL AND plant_code IS NOT NULL
    GROUP BY ALL
), fitted AS (
    SELECT plant_code, count(*) AS n, count(reported) AS n_reported,
           if(min(reported) = max(reported) OR min(measured) = max(measured), 0,
              least(corr(reported, measured) ** 2, 1)) AS fit
    FROM kept JOIN load_reported_series USING (plant_code, month)
    GROUP BY plant_code
)
SELECT plant_code, r2, verdict, if(n_reported = n, fit, NULL) AS kept_r2,
       CASE WHEN n IS NULL THEN 'undefined'
            WHEN n_reported < n THEN 'pending'
            WHEN fit >= 0.5 THEN 'confirmed'
            ELSE 'issue' END AS kept_verdict,
       CASE WHEN reason = 'no_series' THEN reason
            WHEN plant_code NOT IN (SELECT plant_code FROM kept) THEN 'no_measured'
            WHEN n IS NULL THEN 'no_overlap'
            WHEN n_reported < n THEN 'null_reported' END AS kept_reason
FROM score_plants LEFT JOIN fitted USING (plant_code)
WHERE plant_code IN (SELECT plant_code
                     FROM build_snapshot JOIN rejected USING (plant_code, location_id))
