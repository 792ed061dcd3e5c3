WITH listed AS (
    SELECT check_id, plant_code, mapping_ok,
           unnest([id::BIGINT FOR id IN string_split(loc_id, ';')
                   IF regexp_full_match(id, '\d{1,18}')]) AS location_id
    FROM review_checks
    WHERE mapping_ok IS NOT NULL
)
SELECT location_id, plant_id, plant_code, max(listed.check_id) AS check_id,
       CASE arg_max(mapping_ok, listed.check_id) WHEN true THEN 'approved'
                                                 WHEN false THEN 'rejected'
                                                 ELSE 'unreviewed' END AS finding
FROM location_plants
LEFT JOIN plants USING (plant_id)
LEFT JOIN listed USING (plant_code, location_id)
GROUP BY location_id, plant_id, plant_code
