SELECT date_trunc('month', gas_day)::DATE AS month,
       CASE WHEN gas_day IS NULL THEN 'no_day'
            WHEN gas_day NOT BETWEEN DATE '2014-01-01' AND DATE '2018-05-31' THEN 'outside_window'
            WHEN location_roles.location_role_id IS NULL THEN 'unknown_location_role'
            WHEN locations.location_id IS NULL THEN 'unknown_location'
            WHEN flow_roles.role_id IS NULL THEN 'unknown_role'
            WHEN mapped.location_id IS NULL THEN 'unmapped'
            WHEN sign + scheduled + no_notice IS NULL THEN 'null_volume'
            ELSE 'counted' END AS fate,
       count(*) AS n_rows, coalesce(sum(scheduled), 0)::BIGINT AS scheduled
FROM flows
LEFT JOIN location_roles USING (location_role_id)
LEFT JOIN locations USING (location_id)
LEFT JOIN flow_roles USING (role_id)
LEFT JOIN (SELECT DISTINCT location_id FROM location_plants JOIN plants USING (plant_id)) AS mapped
    USING (location_id)
GROUP BY 1, 2
