-- Every doubtful plant with every other meter of its counties that follows its reports.
-- uses: doubtful_counties, mapping_links, location_months, load_reported_series
SELECT plant_code, location_id, count(*) AS n_months,
       if(min(reported) = max(reported) OR min(measured) = max(measured), 0,
          corr(reported, measured)) AS r
FROM doubtful_counties
JOIN locations USING (state, county)
ANTI JOIN mapping_links USING (plant_code, location_id)
JOIN location_months USING (location_id)
JOIN load_reported_series USING (plant_code, month)
WHERE reported IS NOT NULL AND measured IS NOT NULL
GROUP BY plant_code, location_id
HAVING n_months >= 12 AND r > 0
