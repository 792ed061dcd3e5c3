-- uses: mapping_links, location_months, load_reported_series
WITH shared AS (
    SELECT * FROM mapping_links QUALIFY count(*) OVER (PARTITION BY location_id) > 1
), weighted AS (
    SELECT location_id, month, plant_code, measured, if(reported > 0, reported, 0) AS weight
    FROM shared
    JOIN location_months USING (location_id)
    LEFT JOIN load_reported_series USING (plant_code, month)
    WHERE measured IS NOT NULL
)
SELECT location_id, month, plant_code,
       if(sum(weight) OVER w = 0, 1 / count(*) OVER w, weight / sum(weight) OVER w) AS share,
       share * measured AS allocated
FROM weighted
WINDOW w AS (PARTITION BY location_id, month)
