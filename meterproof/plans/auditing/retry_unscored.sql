-- uses: score_plants, current_verdicts, measured_months, merge_reported_revisions, checked_answers
WITH unscored AS (
    SELECT plant_code, coalesce(logged.verdict, fresh.verdict) AS old_verdict
    FROM score_plants AS fresh LEFT JOIN current_verdicts AS logged USING (plant_code)
    WHERE old_verdict IN ('undefined', 'pending')
), fitted AS (
    SELECT plant_code, count(*) AS n, count(reported) AS n_reported,
           if(min(reported) = max(reported) OR min(measured) = max(measured), 0,
              least(corr(reported, measured) ** 2, 1)) AS fit
    FROM measured_months JOIN merge_reported_revisions USING (plant_code, month)
    GROUP BY plant_code
), judged AS (
    SELECT *,
           CASE WHEN plant_code NOT IN (SELECT plant_code FROM checked_answers
                                        WHERE problem IS NULL)
                    THEN 'no_series'
                WHEN plant_code NOT IN (SELECT plant_code FROM measured_months) THEN 'no_measured'
                WHEN n IS NULL THEN 'no_overlap'
                WHEN n_reported < n THEN 'null_reported' END AS reason
    FROM unscored LEFT JOIN fitted USING (plant_code)
)
SELECT plant_code, old_verdict, coalesce(n, 0) AS n_months, if(reason IS NULL, fit, NULL) AS r2,
       CASE WHEN reason = 'null_reported' THEN 'pending'
            WHEN reason IS NOT NULL THEN 'undefined'
            WHEN fit >= 0.5 THEN 'confirmed'
            ELSE 'issue' END AS verdict,
       reason
FROM judged
