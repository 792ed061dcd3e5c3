-- uses: log_fields
SELECT line_id, date_attr, plant_code, loc_id, r2_text,
       CASE WHEN r2 >= 0.5 THEN 'good' WHEN r2 < 0.5 THEN 'bad' ELSE 'N/A' END AS status
FROM log_fields
WHERE is_valid
