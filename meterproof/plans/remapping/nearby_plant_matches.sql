-- uses: score_plants, series_metadata, measured_months, load_reported_series
WITH sites AS (
    SELECT plant_code, radians(lat) AS phi, radians(lon) AS lam
    FROM series_metadata
    WHERE abs(lat) <= 90 AND abs(lon) <= 180
), distances AS (
    SELECT a.plant_code, b.plant_code AS neighbour_code,
           2 * 6371 * asin(least(1, sqrt(sin((a.phi - b.phi) / 2) ** 2
               + cos(a.phi) * cos(b.phi) * sin((a.lam - b.lam) / 2) ** 2))) AS distance_km
    FROM sites AS a JOIN sites AS b ON a.plant_code <> b.plant_code
    WHERE a.plant_code IN (SELECT plant_code FROM score_plants WHERE verdict = 'issue')
), closest AS (
    SELECT *, (row_number() OVER ranking)::INT AS place
    FROM distances
    WHERE distance_km <= 25
    WINDOW ranking AS (PARTITION BY plant_code ORDER BY round(distance_km, 6), neighbour_code)
    QUALIFY place <= 3
), fitted AS (
    SELECT n.plant_code, place, count(*) AS n,
           if(min(reported) = max(reported) OR min(measured) = max(measured), 0,
              least(corr(reported, measured) ** 2, 1)) AS fit
    FROM closest AS n
    JOIN measured_months AS m ON m.plant_code = n.plant_code
    JOIN load_reported_series AS r ON r.plant_code = neighbour_code AND r.month = m.month
    WHERE reported IS NOT NULL
    GROUP BY ALL
)
SELECT plant_code, place, neighbour_code, distance_km, coalesce(n, 0) AS n_months,
       if(n >= 12, fit, NULL) AS r2
FROM closest LEFT JOIN fitted USING (plant_code, place)
