-- uses: aligned_months, score_plants
SELECT plant_code, n_months,
       CASE WHEN min(reported) = max(reported) THEN NULL
            WHEN min(measured) = max(measured) THEN 0
            ELSE regr_slope(measured, reported) END AS slope,
       avg(measured) - slope * avg(reported) AS intercept,
       if(min(reported) = max(reported) OR min(measured) = max(measured), 0,
          corr(reported, measured)) AS r,
       sum(measured) / nullif(sum(reported), 0) AS volume_ratio,
       verdict = 'confirmed' AND r < 0 AS inverted
FROM aligned_months JOIN score_plants USING (plant_code)
WHERE r2 IS NOT NULL
GROUP BY plant_code, n_months, verdict
