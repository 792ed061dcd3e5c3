-- uses: build_snapshot
SELECT * FROM build_snapshot
