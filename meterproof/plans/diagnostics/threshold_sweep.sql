-- uses: score_plants
WITH findings AS (
    SELECT plant_code, arg_max(mapping_ok, check_id) AS mapping_ok
    FROM review_checks
    WHERE mapping_ok IS NOT NULL
    GROUP BY plant_code
), trials AS (
    SELECT threshold_pct::INT AS threshold_pct, r2 >= threshold_pct / 100 AS passes, mapping_ok
    FROM range(5, 100, 5) AS thresholds(threshold_pct)
    LEFT JOIN (score_plants LEFT JOIN findings USING (plant_code)) ON true
)
SELECT threshold_pct, count(*) FILTER (passes) AS n_confirmed,
       count(*) FILTER (NOT passes) AS n_issue,
       count(*) FILTER (passes AND NOT mapping_ok) AS n_false_confirmed,
       count(*) FILTER (NOT passes AND mapping_ok) AS n_false_issue
FROM trials
GROUP BY threshold_pct
