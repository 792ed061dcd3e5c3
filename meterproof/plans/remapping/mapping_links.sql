-- Each pair of a location and a plant code once.
SELECT DISTINCT location_id, plant_code
FROM location_plants JOIN plants USING (plant_id)
WHERE plant_code IS NOT NULL
