-- uses: signed_flows, busiest_plant, load_reported_series
WITH days AS (
    SELECT plant_code, location_id, month, gas_day, sum(total_volume)::BIGINT AS volume
    FROM signed_flows JOIN busiest_plant USING (plant_code)
    GROUP BY ALL
)
SELECT plant_code, location_id, gas_day, volume,
       (sum(volume) OVER so_far)::BIGINT AS month_to_date, reported
FROM days LEFT JOIN load_reported_series USING (plant_code, month)
WINDOW so_far AS (PARTITION BY location_id, month ORDER BY gas_day)
