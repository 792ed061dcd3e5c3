-- A plant's aligned snapshot rows, summed in runs of as many rows as its first month has.
-- uses: build_snapshot, load_reported_series
WITH numbered AS (
    SELECT plant_code, month, reported, measured,
           row_number() OVER (PARTITION BY plant_code ORDER BY month, location_id) - 1 AS place,
           month = min(month) OVER (PARTITION BY plant_code) AS is_earliest
    FROM build_snapshot JOIN load_reported_series USING (plant_code, month)
    WHERE measured IS NOT NULL
), strides AS (
    SELECT plant_code, count(*) AS stride FROM numbered WHERE is_earliest GROUP BY plant_code
)
SELECT plant_code, stride, place // stride AS group_number, min(month) AS month,
       first(reported ORDER BY place) AS reported, sum(measured)::BIGINT AS measured
FROM numbered JOIN strides USING (plant_code)
GROUP BY ALL
