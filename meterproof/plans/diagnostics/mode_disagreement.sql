-- uses: reconcile_pairs, score_plants
SELECT DISTINCT plant_code, cached.r2 AS snapshot_r2, live.r2 AS live_r2,
       cached.verdict AS snapshot_verdict, live.verdict AS live_verdict,
       cached.verdict IS DISTINCT FROM live.verdict AS disagree
FROM reconcile_pairs AS live LEFT JOIN score_plants AS cached USING (plant_code)
