-- uses: consolidate_ledger, reconcile_plants, owner_details
WITH results AS (
    SELECT loc_id, plant_code, r2_text FROM consolidate_ledger
    UNION ALL
    SELECT loc_id, plant_code, coalesce(printf('%.4f', r2), 'undefined')
    FROM reconcile_plants
    WHERE verdict <> 'pending' AND regexp_full_match(plant_code::VARCHAR, '\d{1,18}')
)
SELECT coalesce(analyst, 'NA') AS analyst, coalesce(pipe_id, 'NA') AS pipe_id,
       coalesce(location_name, 'NA') AS location_name, loc_id,
       coalesce(facility_id, 'NA') AS facility_id, coalesce(county, 'NA') AS county,
       coalesce(state, 'NA') AS state, plant_code, r2_text
FROM results
LEFT JOIN owner_details
    ON location_id = try_cast(regexp_extract(loc_id, '^(\d{1,18})(;|$)', 1) AS BIGINT)
