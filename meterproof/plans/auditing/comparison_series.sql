-- uses: aligned_months, score_plants
SELECT plant_code, month, unnest(['reported', 'measured']) AS series_name,
       unnest([reported, measured::DOUBLE]) AS volume,
       printf('Location ID: [%s] Plant code: %d', replace(loc_id, ';', ', '), plant_code) AS title,
       printf('$R^2$ = %.4f', r2) AS caption
FROM aligned_months JOIN score_plants USING (plant_code)
WHERE r2 IS NOT NULL
