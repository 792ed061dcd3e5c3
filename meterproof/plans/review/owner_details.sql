-- What the worklist shows of each location that has an owner and a name, as text.
-- uses: location_owners
SELECT location_id, analyst, pipe_id::VARCHAR AS pipe_id,
       replace(location_name, ',', ' ') AS location_name, facility_id::VARCHAR AS facility_id,
       county, state
FROM location_owners
WHERE location_name IS NOT NULL
