-- uses: posted_volumes, load_reported_series, series_metadata
WITH months AS (
    SELECT cutoff, plant_code, month, sum(volume) AS total
    FROM (SELECT *, make_date(unnest([2015, 2016, 2017, 2018, 2019]), 1, 1) AS cutoff
          FROM posted_volumes)
    WHERE posted_at < cutoff AND plant_code IS NOT NULL
    GROUP BY ALL
), fitted AS (
    SELECT cutoff, plant_code, count(*) AS n, count(reported) AS n_reported,
           if(min(reported) = max(reported) OR min(total) = max(total), 0,
              least(corr(reported, total) ** 2, 1)) AS fit
    FROM months JOIN load_reported_series USING (plant_code, month)
    WHERE total IS NOT NULL
    GROUP BY ALL
)
SELECT cutoff, plant_code, coalesce(n, 0) AS n_months, if(n_reported = n, fit, NULL) AS r2,
       CASE WHEN n IS NULL THEN 'undefined'
            WHEN n_reported < n THEN 'pending'
            WHEN fit >= 0.5 THEN 'confirmed'
            ELSE 'issue' END AS verdict,
       lag(verdict) OVER (PARTITION BY plant_code ORDER BY cutoff) AS previous_verdict
FROM (SELECT DISTINCT cutoff, plant_code FROM months) LEFT JOIN fitted USING (cutoff, plant_code)
