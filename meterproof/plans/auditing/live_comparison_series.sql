-- uses: reconcile_pairs, monthly_by_plant, load_reported_series
SELECT location_id, plant_code, month, unnest(['reported', 'measured']) AS series_name,
       unnest([reported, scheduled_volume::DOUBLE]) AS volume,
       printf('Location ID: %d Plant code: %d', location_id, plant_code) AS title,
       printf('$R^2$ = %.4f', r2) AS caption
FROM (SELECT DISTINCT location_id, plant_code, r2 FROM reconcile_pairs WHERE r2 IS NOT NULL)
JOIN monthly_by_plant USING (plant_code)
JOIN load_reported_series USING (plant_code, month)
WHERE scheduled_volume IS NOT NULL
