-- uses: score_plants, measured_months, mapping_links, load_reported_series
WITH clean AS (
    SELECT plant_code, date_trunc('month', gas_day)::DATE AS month,
           sum(-sign * (scheduled + no_notice))::BIGINT AS measured
    FROM (SELECT DISTINCT * FROM flows)
    JOIN location_roles USING (location_role_id)
    JOIN locations USING (location_id)
    JOIN flow_roles USING (role_id)
    JOIN mapping_links USING (location_id)
    WHERE gas_day BETWEEN DATE '2014-01-01' AND DATE '2018-05-31'
    GROUP BY ALL
), fitted AS (
    SELECT plant_code,
           if(min(reported) = max(reported) OR min(measured) = max(measured), 0,
              least(corr(reported, measured) ** 2, 1)) AS fit
    FROM clean JOIN load_reported_series USING (plant_code, month)
    WHERE measured IS NOT NULL
    GROUP BY plant_code
)
SELECT plant_code, volume, clean_volume, r2, if(reason IS NULL, fit, NULL) AS clean_r2, verdict,
       CASE WHEN clean_r2 >= 0.5 THEN 'confirmed' WHEN clean_r2 < 0.5 THEN 'issue' ELSE verdict END
           AS clean_verdict
FROM score_plants
LEFT JOIN fitted USING (plant_code)
LEFT JOIN (SELECT plant_code, sum(measured)::BIGINT AS volume FROM measured_months GROUP BY ALL)
    USING (plant_code)
LEFT JOIN (SELECT plant_code, sum(measured)::BIGINT AS clean_volume FROM clean GROUP BY ALL)
    USING (plant_code)
