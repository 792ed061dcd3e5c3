-- uses: mapping_clusters, mapping_links, location_months, load_reported_series
WITH metered AS (
    SELECT cluster_id, month, sum(measured) AS measured
    FROM (SELECT DISTINCT cluster_id, location_id
          FROM mapping_clusters JOIN mapping_links USING (plant_code))
    JOIN location_months USING (location_id)
    WHERE measured IS NOT NULL
    GROUP BY ALL
), burned AS (
    SELECT cluster_id, month, sum(series.reported ORDER BY plant_code) AS reported
    FROM mapping_clusters JOIN load_reported_series AS series USING (plant_code)
    GROUP BY cluster_id, month, n_plants
    HAVING count(series.reported) = n_plants
), fitted AS (
    SELECT cluster_id, count(*) AS n,
           if(min(reported) = max(reported) OR min(measured) = max(measured), 0,
              least(corr(reported, measured) ** 2, 1)) AS r2
    FROM metered JOIN burned USING (cluster_id, month)
    GROUP BY cluster_id
)
SELECT DISTINCT cluster_id, n_plants, coalesce(n, 0) AS n_months, r2,
       CASE WHEN r2 >= 0.5 THEN 'confirmed'
            WHEN r2 < 0.5 THEN 'issue'
            ELSE 'undefined' END AS verdict
FROM mapping_clusters LEFT JOIN fitted USING (cluster_id)
WHERE n_plants > 1
