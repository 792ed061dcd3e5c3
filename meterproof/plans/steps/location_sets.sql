-- uses: build_snapshot
SELECT plant_code, list_sort(list(DISTINCT location_id)) AS location_ids
FROM build_snapshot
WHERE plant_code IS NOT NULL
GROUP BY plant_code
