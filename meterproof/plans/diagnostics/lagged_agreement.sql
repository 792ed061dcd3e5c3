-- uses: measured_months, load_reported_series
WITH shifted AS (
    SELECT plant_code, lag, (month + to_months(lag))::DATE AS month, measured
    FROM (SELECT *, unnest([-3, -2, -1, 0, 1, 2, 3]) AS lag FROM measured_months)
), scored AS (
    SELECT plant_code, lag, count(*) AS n_months,
           if(min(reported) = max(reported) OR min(measured) = max(measured), 0,
              least(corr(reported, measured) ** 2, 1)) AS r2
    FROM shifted JOIN load_reported_series USING (plant_code, month)
    WHERE reported IS NOT NULL
    GROUP BY plant_code, lag
    HAVING n_months >= 12
)
SELECT plant_code, lag AS best_lag, n_months, r2 AS best_r2,
       max(if(lag = 0, r2, NULL)) OVER (PARTITION BY plant_code) AS unlagged_r2
FROM scored
QUALIFY row_number() OVER (PARTITION BY plant_code ORDER BY round(r2, 9) DESC, abs(lag), lag) = 1
