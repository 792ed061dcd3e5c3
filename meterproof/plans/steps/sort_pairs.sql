-- uses: location_plant_pairs
SELECT * FROM location_plant_pairs ORDER BY pos
