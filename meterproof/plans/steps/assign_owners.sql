-- uses: consolidate_ledger, first_id, location_owners
SELECT line_id, plant_code, analyst, pipe_id, location_name, facility_id, county, state
FROM consolidate_ledger
JOIN first_id USING (line_id)
LEFT JOIN (FROM location_owners WHERE location_name IS NOT NULL) USING (location_id)
