SELECT location_role_id, gas_day, scheduled, no_notice, location_id, sign, plant_code
FROM flows
JOIN location_roles USING (location_role_id)
JOIN locations USING (location_id)
JOIN flow_roles USING (role_id)
JOIN location_plants USING (location_id)
JOIN plants USING (plant_id)
