-- uses: score_plants
SELECT plant_code, n_months, r2 FROM score_plants WHERE n_months > 0
