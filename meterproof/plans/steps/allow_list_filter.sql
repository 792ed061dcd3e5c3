-- uses: first_id
SELECT DISTINCT location_id, pipe_id, attr_value AS analyst
FROM locations JOIN pipe_attributes USING (pipe_id)
WHERE location_id IN (SELECT location_id FROM first_id)
  AND regexp_full_match(attr_value, 'analyst_[0-4]')
