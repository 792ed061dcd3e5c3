-- uses: current_verdicts, import_ledger, score_plants
WITH logged AS (SELECT * FROM import_ledger SEMI JOIN current_verdicts USING (line_id))
SELECT plant_code, logged.verdict AS logged_verdict, logged.r2 AS logged_r2,
       fresh.verdict, fresh.r2,
       CASE WHEN logged.plant_code IS NULL THEN 'new'
            WHEN fresh.plant_code IS NULL THEN 'gone'
            WHEN logged.verdict = fresh.verdict THEN 'same'
            ELSE 'changed' END AS drift
FROM logged FULL JOIN score_plants AS fresh USING (plant_code)
