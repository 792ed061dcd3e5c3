SELECT location_role_id, gas_day, date_trunc('month', gas_day)::DATE AS month FROM flows
