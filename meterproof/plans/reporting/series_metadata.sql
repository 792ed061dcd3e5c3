-- uses: checked_answers
SELECT plant_code, problem, lat::DOUBLE AS lat, lon::DOUBLE AS lon, start_period, end_period,
       len(amounts) AS n_points, len(amounts) - list_count(amounts) AS n_missing
FROM checked_answers
WHERE fetch_id IS NULL AND problem IS NULL
UNION ALL BY NAME
SELECT plant_code, problem FROM checked_answers WHERE fetch_id IS NULL AND problem IS NOT NULL
