-- uses: aligned_months, regression_fit
WITH residuals AS (
    SELECT *, measured - (slope * reported + intercept) AS residual
    FROM aligned_months JOIN regression_fit USING (plant_code)
    WHERE n_months >= 12 AND r * r > 0 AND r * r < 0.999999
)
SELECT plant_code, month, reported, measured, residual,
       residual / sqrt(sum(residual ** 2) OVER (PARTITION BY plant_code) / (n_months - 2)) AS z
FROM residuals
QUALIFY abs(z) > 3
