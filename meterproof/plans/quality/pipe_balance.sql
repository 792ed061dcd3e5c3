SELECT pipe_id, date_trunc('month', gas_day)::DATE AS month,
       coalesce(sum(scheduled + no_notice) FILTER (sign > 0), 0)::BIGINT AS received,
       coalesce(sum(scheduled + no_notice) FILTER (sign < 0), 0)::BIGINT AS delivered,
       coalesce(sum(scheduled + no_notice) FILTER (sign IS NULL), 0)::BIGINT AS undirected,
       received - delivered AS imbalance
FROM flows
JOIN location_roles USING (location_role_id)
JOIN locations USING (location_id)
JOIN flow_roles USING (role_id)
GROUP BY 1, 2
