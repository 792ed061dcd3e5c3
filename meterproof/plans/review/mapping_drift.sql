-- uses: current_verdicts, import_ledger, mapping_links
WITH logged AS (
    SELECT plant_code, unnest(location_ids) AS location_id
    FROM import_ledger SEMI JOIN current_verdicts USING (line_id)
), present AS (
    SELECT plant_code, location_id FROM mapping_links SEMI JOIN current_verdicts USING (plant_code)
)
SELECT *, 'added' AS change FROM (FROM present EXCEPT FROM logged)
UNION ALL
SELECT *, 'removed' FROM (FROM logged EXCEPT FROM present)
