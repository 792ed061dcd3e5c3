-- uses: aligned_months
WITH spans AS (
    SELECT ending.plant_code, ending.month, earlier.reported, earlier.measured
    FROM aligned_months AS ending
    JOIN aligned_months AS earlier
        ON earlier.plant_code = ending.plant_code
       AND date_diff('month', earlier.month, ending.month) BETWEEN 0 AND 11
)
SELECT plant_code, month, count(*) AS n_months,
       CASE WHEN count(*) > 5 AND count(reported) = count(*) THEN
           if(min(reported) = max(reported) OR min(measured) = max(measured), 0,
              least(corr(reported, measured) ** 2, 1)) END AS r2
FROM spans
GROUP BY plant_code, month
