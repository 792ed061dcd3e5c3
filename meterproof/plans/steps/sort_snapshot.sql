-- uses: build_snapshot
SELECT row_number() OVER (ORDER BY plant_code NULLS LAST, location_id, month) AS pos, *
FROM build_snapshot
