-- uses: log_fields
SELECT line_id, log_name, loc_id, r2_text, plant_code, date_attr, is_valid FROM log_fields
