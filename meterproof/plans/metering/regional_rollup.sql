-- uses: location_months, mapping_links, score_plants
WITH placed AS (
    SELECT month, state, county, measured,
           location_id IN (SELECT location_id FROM mapping_links) AS mapped,
           location_id IN (SELECT location_id
                           FROM mapping_links JOIN score_plants USING (plant_code)
                           WHERE verdict = 'confirmed') AS confirmed
    FROM location_months JOIN locations USING (location_id)
    WHERE measured IS NOT NULL
)
SELECT CASE grouping(state, county) WHEN 0 THEN 'county' WHEN 1 THEN 'state' ELSE 'all' END
           AS grain,
       month, state, county, sum(measured)::BIGINT AS total_volume,
       sum(if(mapped, measured, 0))::BIGINT AS mapped_volume,
       sum(if(confirmed, measured, 0))::BIGINT AS confirmed_volume
FROM placed
GROUP BY month, ROLLUP (state, county)
