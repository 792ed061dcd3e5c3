-- uses: assign_owners
SELECT line_id, plant_code, coalesce(analyst, 'NA') AS analyst,
       coalesce(pipe_id::VARCHAR, 'NA') AS pipe_id, coalesce(location_name, 'NA') AS location_name,
       coalesce(facility_id::VARCHAR, 'NA') AS facility_id, coalesce(county, 'NA') AS county,
       coalesce(state, 'NA') AS state
FROM assign_owners
