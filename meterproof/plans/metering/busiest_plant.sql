-- The plant code with the most rows behind the snapshot.
-- uses: signed_flows
SELECT plant_code
FROM signed_flows
WHERE plant_code IS NOT NULL
GROUP BY plant_code
ORDER BY count(*) DESC, plant_code
LIMIT 1
