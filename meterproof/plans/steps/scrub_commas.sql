SELECT location_id, replace(location_name, ',', ' ') AS location_name FROM locations
