-- uses: build_snapshot
SELECT DISTINCT plant_code FROM build_snapshot WHERE plant_code IS NOT NULL
