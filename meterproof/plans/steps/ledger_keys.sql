-- uses: log_fields
SELECT DISTINCT plant_code FROM log_fields WHERE plant_code IS NOT NULL
