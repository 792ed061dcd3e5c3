-- uses: measured_months, load_reported_series
SELECT plant_code, month, reported, measured, n_locations
FROM measured_months JOIN load_reported_series USING (plant_code, month)
