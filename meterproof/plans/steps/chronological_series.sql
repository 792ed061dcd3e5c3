-- uses: load_reported_series
SELECT * FROM load_reported_series ORDER BY plant_code, pos
