-- The rows behind the snapshot, with the time at which each was posted.
SELECT posted_at, date_trunc('month', gas_day)::DATE AS month, location_id, plant_code,
       -sign * (scheduled + no_notice) AS volume
FROM flows
JOIN location_roles USING (location_role_id)
JOIN locations USING (location_id)
JOIN flow_roles USING (role_id)
JOIN location_plants USING (location_id)
JOIN plants USING (plant_id)
WHERE gas_day BETWEEN DATE '2014-01-01' AND DATE '2018-05-31'
