-- uses: score_plants
SELECT plant_code, n_months, r2, verdict, reason FROM score_plants
