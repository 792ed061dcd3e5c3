-- uses: signed_flows, aligned_months, score_plants
WITH days AS (
    SELECT plant_code, month, gas_day, sum(total_volume)::BIGINT AS volume
    FROM signed_flows
    GROUP BY ALL
)
SELECT plant_code, gas_day, volume,
       reported * volume / sum(volume) OVER (PARTITION BY plant_code, month) AS burn
FROM days
JOIN aligned_months USING (plant_code, month)
JOIN score_plants USING (plant_code)
WHERE verdict = 'confirmed' AND volume > 0
