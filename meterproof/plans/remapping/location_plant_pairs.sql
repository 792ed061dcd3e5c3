SELECT row_number() OVER (ORDER BY location_id, plant_code NULLS LAST) AS pos,
       location_id, plant_code
FROM location_plants JOIN plants USING (plant_id)
