WITH days AS (
    SELECT *,
           gas_day - (row_number() OVER (PARTITION BY location_role_id ORDER BY gas_day))::INT
               AS run
    FROM (SELECT DISTINCT location_role_id, gas_day FROM flows)
    WHERE location_role_id IS NOT NULL AND gas_day IS NOT NULL
), runs AS (
    SELECT location_role_id, min(gas_day) AS first_day, max(gas_day) AS last_day, count(*) AS length
    FROM days
    GROUP BY location_role_id, run
)
SELECT location_role_id, last_day + 1 AS gap_start,
       lead(first_day) OVER (PARTITION BY location_role_id ORDER BY first_day) - 1 AS gap_end,
       gap_end - last_day AS n_days, length AS run_before
FROM runs
QUALIFY n_days >= 7
