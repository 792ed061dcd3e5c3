-- uses: score_plants
SELECT plant_code, r2, coalesce(printf('%.4f', r2), 'undefined') AS r2_text FROM score_plants
