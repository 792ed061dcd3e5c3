SELECT location_id, min(attr_value) AS analyst, count(DISTINCT attr_value) AS n_analysts, pipe_id,
       location_name, facility_id, county, state
FROM locations JOIN pipe_attributes USING (pipe_id)
WHERE regexp_full_match(attr_value, 'analyst_[0-4]')
GROUP BY ALL
