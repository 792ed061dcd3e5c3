-- uses: build_snapshot
SELECT * FROM build_snapshot WHERE measured IS NOT NULL
