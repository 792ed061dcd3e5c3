-- uses: build_snapshot, busiest_plant
SELECT * FROM build_snapshot SEMI JOIN busiest_plant USING (plant_code)
