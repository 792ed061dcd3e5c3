-- uses: consolidate_ledger, owner_details
SELECT line_id, coalesce(analyst, 'NA') AS analyst, coalesce(pipe_id, 'NA') AS pipe_id,
       coalesce(location_name, 'NA') AS location_name, loc_id,
       coalesce(facility_id, 'NA') AS facility_id, coalesce(county, 'NA') AS county,
       coalesce(state, 'NA') AS state, plant_code, r2_text
FROM consolidate_ledger
LEFT JOIN owner_details
    ON location_id = try_cast(regexp_extract(loc_id, '^(\d{1,18})(;|$)', 1) AS BIGINT)
