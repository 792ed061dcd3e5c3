-- uses: score_plants
SELECT plant_code, verdict, reason FROM score_plants WHERE r2 IS NULL
