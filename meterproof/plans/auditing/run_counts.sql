-- uses: score_plants, reconcile_plants, consolidate_ledger
SELECT (SELECT count(*) FROM location_plants JOIN plants USING (plant_id)) AS n_pairs,
       (SELECT count(*) FROM score_plants) AS n_plants,
       (SELECT count(*) FROM score_plants) - count(*) AS n_skipped,
       count(*) FILTER (verdict = 'confirmed') AS n_confirmed,
       count(*) FILTER (verdict = 'issue') AS n_issue,
       count(*) FILTER (verdict = 'undefined') AS n_undefined,
       count(*) FILTER (verdict = 'pending') AS n_pending,
       (SELECT count(*) FROM consolidate_ledger) + count(log_line) AS n_results
FROM reconcile_plants
