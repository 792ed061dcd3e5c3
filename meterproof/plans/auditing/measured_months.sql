-- Each plant's measured series.
-- uses: build_snapshot
SELECT plant_code, month, sum(measured)::BIGINT AS measured, count(*) AS n_locations
FROM build_snapshot
WHERE plant_code IS NOT NULL AND measured IS NOT NULL
GROUP BY ALL
