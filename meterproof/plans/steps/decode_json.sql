-- uses: checked_answers
SELECT plant_code, has_entry, start_period, end_period, coalesce(len(periods), 0) AS n_pairs
FROM checked_answers
WHERE fetch_id IS NULL
