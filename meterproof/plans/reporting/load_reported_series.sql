-- uses: answer_points
SELECT plant_code, month, reported, pos FROM answer_points WHERE fetch_id IS NULL
