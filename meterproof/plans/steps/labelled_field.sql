-- uses: log_fields
SELECT line_id, loc_id, plant_text, r2_text, date_text FROM log_fields
