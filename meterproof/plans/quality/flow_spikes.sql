-- uses: daily_totals
SELECT *, count(*) OVER history AS n_history, median(daily_total::DOUBLE) OVER history AS baseline
FROM daily_totals
WINDOW history AS (PARTITION BY location_role_id ORDER BY gas_day
                   RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY n_history >= 14 AND baseline > 0 AND daily_total > 5 * baseline
