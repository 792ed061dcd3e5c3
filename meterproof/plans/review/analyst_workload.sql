-- uses: review_worklist, consolidate_ledger
SELECT CASE grouping(analyst, pipe_id) WHEN 0 THEN 'pipe' WHEN 1 THEN 'analyst' ELSE 'all' END
           AS grain,
       analyst, pipe_id, count(*) FILTER (status = 'good') AS n_good,
       count(*) FILTER (status = 'bad') AS n_bad, count(*) FILTER (status = 'N/A') AS n_na,
       count(DISTINCT plant_code) AS n_plants
FROM review_worklist JOIN consolidate_ledger USING (line_id, plant_code)
GROUP BY ROLLUP (analyst, pipe_id)
HAVING count(*) > 0
