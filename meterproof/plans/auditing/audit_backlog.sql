-- uses: build_snapshot, log_fields
WITH metered AS (
    SELECT plant_code, count(DISTINCT location_id) AS n_locations
    FROM build_snapshot
    WHERE plant_code IS NOT NULL
    GROUP BY plant_code
)
SELECT plant_code, n_locations, count(line_id) AS n_lines, count(*) FILTER (is_valid) AS n_valid,
       CASE WHEN n_lines = 0 THEN 'todo'
            WHEN n_valid > 0 THEN 'logged'
            ELSE 'hidden' END AS progress
FROM metered LEFT JOIN log_fields USING (plant_code)
GROUP BY plant_code, n_locations
