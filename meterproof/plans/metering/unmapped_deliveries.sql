-- uses: location_months, mapping_links
WITH totals AS (
    SELECT location_id, sum(measured)::BIGINT AS volume, count(measured) AS n_months
    FROM location_months ANTI JOIN mapping_links USING (location_id)
    GROUP BY location_id
)
SELECT location_id, state,
       (row_number() OVER (PARTITION BY state ORDER BY volume DESC, location_id))::INT AS place,
       facility_id, volume, n_months
FROM totals JOIN locations USING (location_id)
WHERE volume > 0
QUALIFY place <= 20
