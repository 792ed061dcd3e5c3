-- uses: score_plants
SELECT plant_code, verdict, DATE '2020-01-31' AS date_attr
FROM score_plants
WHERE verdict <> 'pending'
