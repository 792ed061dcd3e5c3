-- uses: log_fields
SELECT plant_code, line_id, date_attr, loc_id, r2_text, log_name AS verdict,
       count(*) OVER plant AS n_lines, count(DISTINCT log_name) OVER plant > 1 AS conflicting
FROM log_fields
WHERE is_valid
WINDOW plant AS (PARTITION BY plant_code)
QUALIFY row_number() OVER (plant ORDER BY date_attr DESC NULLS LAST, line_id DESC) = 1
