-- uses: measured_months, load_reported_series
WITH calendar AS (
    SELECT plant_code,
           unnest(generate_series(DATE '2014-01-01', DATE '2018-05-01', INTERVAL 1 MONTH))::DATE
               AS month
    FROM (SELECT plant_code FROM plants UNION SELECT plant_code FROM series_payloads)
    WHERE plant_code IS NOT NULL
), sides AS (
    SELECT plant_code, month, measured IS NOT NULL AS m, reported IS NOT NULL AS r
    FROM calendar
    LEFT JOIN measured_months USING (plant_code, month)
    LEFT JOIN load_reported_series USING (plant_code, month)
)
SELECT plant_code, count(*) FILTER (m AND r) AS n_both,
       count(*) FILTER (m AND NOT r) AS n_measured_only,
       count(*) FILTER (r AND NOT m) AS n_reported_only,
       count(*) FILTER (NOT m AND NOT r) AS n_neither,
       min(month) FILTER (m AND r) AS first_both, max(month) FILTER (m AND r) AS last_both,
       list_max([len(gap) FOR gap IN
                 string_split(string_agg(if(m AND r, '|', '.'), '' ORDER BY month), '|')])
           AS longest_gap
FROM sides
GROUP BY plant_code
