-- uses: reconcile_snapshot_file, score_plants
SELECT plant_code, archived.r2 AS r2_before, archived.verdict AS verdict_before,
       present.r2 AS r2_after, present.verdict AS verdict_after,
       archived.verdict <> present.verdict AS has_moved
FROM reconcile_snapshot_file AS archived JOIN score_plants AS present USING (plant_code)
