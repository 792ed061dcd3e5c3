SELECT DISTINCT flows.*
FROM flows SEMI JOIN location_roles USING (location_role_id)
WHERE gas_day IS NOT NULL
