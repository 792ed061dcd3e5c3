SELECT gas_day, date_trunc('month', gas_day)::DATE AS month, location_role_id, location_id,
       plant_code, -sign * scheduled AS scheduled_volume,
       -sign * (scheduled + no_notice) AS total_volume
FROM flows
JOIN location_roles USING (location_role_id)
JOIN locations USING (location_id)
JOIN flow_roles USING (role_id)
JOIN location_plants USING (location_id)
JOIN plants USING (plant_id)
WHERE gas_day BETWEEN DATE '2014-01-01' AND DATE '2018-05-31'
