-- uses: aligned_months, score_plants
WITH remainders AS (
    SELECT plant_code, r2,
           if(count(DISTINCT reported) OVER season = 1, 0,
              reported - avg(reported) OVER season) AS x,
           if(count(DISTINCT measured) OVER season = 1, 0,
              measured - avg(measured) OVER season) AS y
    FROM aligned_months JOIN score_plants USING (plant_code)
    WHERE r2 IS NOT NULL AND n_months >= 24
    WINDOW season AS (PARTITION BY plant_code, month(month))
)
SELECT plant_code, r2,
       if(min(x) = max(x) OR min(y) = max(y), 0,
          least(corr(x, y) ** 2, 1)) AS adjusted_r2,
       r2 >= 0.5 AND adjusted_r2 < 0.5 AS seasonal_only
FROM remainders
GROUP BY plant_code, r2
