-- Scheduled volume per role and day.
SELECT location_role_id, gas_day, sum(scheduled)::BIGINT AS daily_total
FROM flows
WHERE location_role_id IS NOT NULL AND gas_day IS NOT NULL AND scheduled IS NOT NULL
GROUP BY ALL
