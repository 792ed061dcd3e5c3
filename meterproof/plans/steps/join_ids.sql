-- uses: location_sets
SELECT plant_code, array_to_string(location_ids, ';') AS loc_id FROM location_sets
