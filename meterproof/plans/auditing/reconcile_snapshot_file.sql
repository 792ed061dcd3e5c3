-- uses: import_snapshot_csv, load_reported_series, series_metadata
WITH metered AS (
    SELECT plant_code, array_to_string(list_sort(list(DISTINCT location_id)), ';') AS loc_id,
           count(measured) AS n_measured
    FROM import_snapshot_csv
    WHERE problem IS NULL
    GROUP BY plant_code
), months AS (
    SELECT plant_code, month, fsum(measured) AS measured
    FROM import_snapshot_csv
    WHERE measured IS NOT NULL
    GROUP BY ALL
), fitted AS (
    SELECT plant_code, count(*) AS n, count(reported) AS n_reported,
           if(min(reported) = max(reported) OR min(measured) = max(measured), 0,
              least(corr(reported, measured) ** 2, 1)) AS fit
    FROM months JOIN load_reported_series USING (plant_code, month)
    GROUP BY plant_code
), judged AS (
    SELECT *,
           CASE WHEN n_points IS NULL THEN 'no_series'
                WHEN n_measured = 0 THEN 'no_measured'
                WHEN n IS NULL THEN 'no_overlap'
                WHEN n_reported < n THEN 'null_reported' END AS reason
    FROM metered LEFT JOIN fitted USING (plant_code) LEFT JOIN series_metadata USING (plant_code)
)
SELECT plant_code, loc_id, coalesce(n, 0) AS n_months, n_months <= 5 AS low_overlap,
       if(reason IS NULL, fit, NULL) AS r2,
       CASE WHEN reason = 'null_reported' THEN 'pending'
            WHEN reason IS NOT NULL THEN 'undefined'
            WHEN fit >= 0.5 THEN 'confirmed'
            ELSE 'issue' END AS verdict,
       reason
FROM judged
