-- uses: signed_flows
WITH deliveries AS (
    SELECT *, gas_day - (dense_rank() OVER (PARTITION BY plant_code ORDER BY gas_day))::INT AS spell
    FROM signed_flows
    WHERE plant_code IS NOT NULL AND scheduled_volume > 0
)
SELECT plant_code, min(gas_day) AS first_day, max(gas_day) AS last_day,
       count(DISTINCT gas_day) AS n_days, sum(scheduled_volume)::BIGINT AS volume
FROM deliveries
GROUP BY plant_code, spell
