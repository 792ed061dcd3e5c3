-- uses: score_plants
SELECT plant_code, r2, verdict FROM score_plants
