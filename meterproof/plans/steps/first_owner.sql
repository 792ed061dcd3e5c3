-- uses: location_owners
SELECT location_id, analyst FROM location_owners
