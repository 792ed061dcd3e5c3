-- uses: mapping_links
WITH RECURSIVE reach(plant_code, other) AS (
    SELECT plant_code, plant_code FROM mapping_links
    UNION
    SELECT reach.plant_code, far.plant_code
    FROM reach
    JOIN mapping_links AS near ON near.plant_code = reach.other
    JOIN mapping_links AS far ON far.location_id = near.location_id
), members AS (
    SELECT plant_code, min(other) AS cluster_id, count(*) AS n_plants FROM reach GROUP BY plant_code
), sizes AS (
    SELECT cluster_id, count(DISTINCT location_id) AS n_locations
    FROM members JOIN mapping_links USING (plant_code)
    GROUP BY cluster_id
)
SELECT plant_code, cluster_id, n_plants, n_locations FROM members JOIN sizes USING (cluster_id)
