-- uses: monthly_by_plant, load_reported_series, series_metadata
WITH fitted AS (
    SELECT plant_code, count(pos) AS n, count(reported) AS n_reported,
           if(min(reported) = max(reported) OR min(aligned) = max(aligned), 0,
              least(corr(reported, aligned) ** 2, 1)) AS fit
    FROM (SELECT *, if(pos IS NULL, NULL, scheduled_volume) AS aligned
          FROM monthly_by_plant LEFT JOIN load_reported_series USING (plant_code, month)
          WHERE scheduled_volume IS NOT NULL)
    GROUP BY plant_code
), judged AS (
    SELECT *,
           CASE WHEN n_points IS NULL THEN 'no_series'
                WHEN n IS NULL THEN 'no_measured'
                WHEN n = 0 THEN 'no_overlap'
                WHEN n_reported < n THEN 'null_reported' END AS reason
    FROM location_plants
    JOIN plants USING (plant_id)
    LEFT JOIN fitted USING (plant_code)
    LEFT JOIN series_metadata USING (plant_code)
    WHERE plant_code IS NOT NULL
)
SELECT location_id, plant_code, coalesce(n, 0) AS n_months, if(reason IS NULL, fit, NULL) AS r2,
       CASE WHEN reason = 'null_reported' THEN 'pending'
            WHEN reason IS NOT NULL THEN 'undefined'
            WHEN fit >= 0.5 THEN 'confirmed'
            ELSE 'issue' END AS verdict,
       reason,
       CASE WHEN verdict <> 'pending' THEN
           printf('loc_id : %d | plant_code : %d | R2 : %s | date_att: 2020-01-31',
                  location_id, plant_code, coalesce(printf('%.4f', r2), 'undefined'))
       END AS log_line
FROM judged
