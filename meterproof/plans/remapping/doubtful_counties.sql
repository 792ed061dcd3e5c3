-- The counties in which each doubtful plant has a meter.
-- uses: mapping_links, score_plants
SELECT DISTINCT plant_code, state, county
FROM score_plants JOIN mapping_links USING (plant_code) JOIN locations USING (location_id)
WHERE verdict = 'issue'
