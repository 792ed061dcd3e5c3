-- uses: aligned_months, score_plants
WITH doubtful AS (
    SELECT plant_code, month, reported, measured,
           (1 - r2) * regr_syy(measured, reported) OVER (PARTITION BY plant_code) AS whole_cost
    FROM aligned_months JOIN score_plants USING (plant_code)
    WHERE verdict = 'issue' AND r2 > 0 AND n_months >= 24
), parts AS (
    SELECT plant_code, break_month, month >= break_month AS is_later, count(*) AS n,
           max(whole_cost) AS whole_cost,
           if(min(reported) = max(reported) OR min(measured) = max(measured), 0,
              least(corr(reported, measured) ** 2, 1)) AS r2,
           (1 - r2) * regr_syy(measured, reported) AS cost
    FROM doubtful JOIN (SELECT plant_code, month AS break_month FROM doubtful) USING (plant_code)
    GROUP BY plant_code, break_month, is_later
), splits AS (
    SELECT plant_code, break_month, earlier.r2 AS r2_before, later.r2 AS r2_after
    FROM parts AS earlier JOIN parts AS later USING (plant_code, break_month)
    WHERE NOT earlier.is_later AND later.is_later AND least(earlier.n, later.n) >= 12
    QUALIFY earlier.cost + later.cost - 1e-9 * later.whole_cost
            <= min(earlier.cost + later.cost) OVER (PARTITION BY plant_code)
)
SELECT * FROM splits QUALIFY break_month = min(break_month) OVER (PARTITION BY plant_code)
