SELECT pipe_id, date_trunc('week', posted_at)::DATE AS week_start, count(*) AS n_rows,
       count(*) FILTER (posted_at::DATE - gas_day > 2) AS n_late,
       max(posted_at::DATE - gas_day)::INT AS max_delay
FROM flows
LEFT JOIN location_roles USING (location_role_id)
LEFT JOIN locations USING (location_id)
WHERE gas_day IS NOT NULL
GROUP BY ALL
