-- uses: daily_totals
WITH marked AS (
    SELECT *, coalesce(lag(gas_day) OVER w <> gas_day - 1 OR lag(daily_total) OVER w <> daily_total,
                       true) AS starts_run
    FROM daily_totals
    WINDOW w AS (PARTITION BY location_role_id ORDER BY gas_day)
), numbered AS (
    SELECT *, sum(starts_run::INT) OVER (PARTITION BY location_role_id ORDER BY gas_day) AS run
    FROM marked
)
SELECT location_role_id, min(gas_day) AS first_day, max(gas_day) AS last_day, count(*) AS n_days,
       daily_total, if(daily_total = 0, 'dead', 'frozen') AS kind
FROM numbered
GROUP BY location_role_id, run, daily_total
HAVING n_days >= 14
