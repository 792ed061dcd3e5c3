-- uses: current_verdicts, consolidate_ledger, review_worklist
SELECT latest.plant_code, line_id, latest.r2_text, status, analyst
FROM current_verdicts AS latest
JOIN consolidate_ledger USING (line_id)
JOIN review_worklist USING (line_id)
WHERE status <> 'good'
