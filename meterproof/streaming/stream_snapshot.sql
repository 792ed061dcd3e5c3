-- uses: signed_flows
SELECT month, location_id, plant_code, sum(total_volume)::BIGINT AS measured, count(*) AS n_rows
FROM signed_flows
GROUP BY ALL
