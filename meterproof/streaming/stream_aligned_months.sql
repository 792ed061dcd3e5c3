-- uses: measured_months, merge_reported_revisions
SELECT plant_code, month, reported, fetch_id, measured
FROM measured_months JOIN merge_reported_revisions USING (plant_code, month)
