-- uses: candidate_pairs
SELECT plant_code, (row_number() OVER ranking)::INT AS place, location_id, n_months, r
FROM candidate_pairs
WINDOW ranking AS (PARTITION BY plant_code ORDER BY round(r, 9) DESC, location_id)
QUALIFY place <= 3
