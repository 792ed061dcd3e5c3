-- uses: load_reported_series
SELECT plant_code, month, reported FROM load_reported_series
