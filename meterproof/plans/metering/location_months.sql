SELECT location_id, date_trunc('month', gas_day)::DATE AS month,
       sum(-sign * (scheduled + no_notice))::BIGINT AS measured, count(DISTINCT gas_day) AS n_days
FROM flows
JOIN location_roles USING (location_role_id)
JOIN locations USING (location_id)
JOIN flow_roles USING (role_id)
WHERE gas_day BETWEEN DATE '2014-01-01' AND DATE '2018-05-31'
GROUP BY ALL
