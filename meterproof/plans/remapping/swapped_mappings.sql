-- uses: doubtful_counties, measured_months, load_reported_series
WITH neighbours AS (
    SELECT DISTINCT one.plant_code AS reporter, other.plant_code AS meter_owner
    FROM doubtful_counties AS one JOIN doubtful_counties AS other USING (state, county)
), fitting AS (
    SELECT reporter, meter_owner,
           if(min(reported) = max(reported) OR min(measured) = max(measured), 0,
              least(corr(reported, measured) ** 2, 1)) AS r2
    FROM neighbours
    JOIN load_reported_series AS r ON r.plant_code = reporter
    JOIN measured_months AS m ON m.plant_code = meter_owner AND m.month = r.month
    WHERE reported IS NOT NULL
    GROUP BY reporter, meter_owner
    HAVING count(*) >= 12 AND r2 >= 0.5
)
SELECT a.reporter AS plant_a, b.reporter AS plant_b, a.r2 AS r2_a, b.r2 AS r2_b
FROM fitting AS a JOIN fitting AS b ON a.reporter = b.meter_owner AND b.reporter = a.meter_owner
WHERE a.reporter < b.reporter
