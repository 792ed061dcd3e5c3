SELECT 'repeated_link' AS problem, location_id AS subject_id,
       count(*) - count(DISTINCT plant_id) AS n
FROM location_plants GROUP BY location_id HAVING n > 0
UNION ALL
SELECT 'shared_location', location_id, count(DISTINCT plant_id) AS n
FROM location_plants GROUP BY location_id HAVING n > 1
UNION ALL
SELECT 'unknown_location', location_id, count(*)
FROM location_plants ANTI JOIN locations USING (location_id) GROUP BY location_id
UNION ALL
SELECT 'unknown_plant', plant_id, count(*)
FROM location_plants ANTI JOIN plants USING (plant_id) GROUP BY plant_id
UNION ALL
SELECT 'no_code', plant_id, 1 FROM plants WHERE plant_code IS NULL
UNION ALL
SELECT 'unmapped_plant', plant_id, 1 FROM plants ANTI JOIN location_plants USING (plant_id)
UNION ALL
SELECT 'shared_code', plant_code, count(*) AS n
FROM plants WHERE plant_code IS NOT NULL GROUP BY plant_code HAVING n > 1
