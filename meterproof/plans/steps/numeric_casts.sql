-- uses: log_fields
SELECT line_id, plant_code, r2 FROM log_fields
