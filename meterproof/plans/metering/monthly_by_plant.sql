-- uses: signed_flows
SELECT plant_code, month, sum(scheduled_volume)::BIGINT AS scheduled_volume,
       sum(total_volume)::BIGINT AS total_volume, count(*) AS n_rows,
       count(DISTINCT gas_day) AS n_days
FROM signed_flows
WHERE plant_code IS NOT NULL
GROUP BY ALL
