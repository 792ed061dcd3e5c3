-- uses: stride_groups, score_plants
SELECT plant_code, stride, count(*) AS n_groups, r2,
       if(min(reported) = max(reported) OR min(measured) = max(measured), 0,
          least(corr(reported, measured) ** 2, 1)) AS r2_stride,
       (r2 >= 0.5) <> (r2_stride >= 0.5) AS flipped
FROM stride_groups JOIN score_plants USING (plant_code)
WHERE r2 IS NOT NULL
GROUP BY plant_code, stride, r2
