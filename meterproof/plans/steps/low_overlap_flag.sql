-- uses: score_plants
SELECT plant_code, n_months, low_overlap FROM score_plants
