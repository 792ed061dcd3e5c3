SELECT location_role_id, gas_day, -sign * scheduled AS scheduled_volume,
       -sign * (scheduled + no_notice) AS total_volume
FROM flows
JOIN location_roles USING (location_role_id)
JOIN locations USING (location_id)
JOIN flow_roles USING (role_id)
