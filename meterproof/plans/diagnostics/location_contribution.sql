-- uses: build_snapshot, score_plants, load_reported_series
WITH members AS (
    SELECT plant_code, r2, unnest(string_split(loc_id, ';'))::BIGINT AS member
    FROM score_plants
    WHERE r2 IS NOT NULL AND loc_id LIKE '%;%'
), parts AS (
    SELECT plant_code, member, location_id = member AS is_alone, month, sum(measured) AS measured
    FROM members JOIN build_snapshot USING (plant_code)
    WHERE measured IS NOT NULL
    GROUP BY ALL
), fitted AS (
    SELECT plant_code, member, is_alone,
           if(min(reported) = max(reported) OR min(measured) = max(measured), 0,
              least(corr(reported, measured) ** 2, 1)) AS fit
    FROM parts JOIN load_reported_series USING (plant_code, month)
    GROUP BY ALL
)
SELECT plant_code, member AS location_id, r2, max(fit) FILTER (is_alone) AS r2_alone,
       max(fit) FILTER (NOT is_alone) AS r2_without,
       coalesce(r2 < 0.5 AND r2_without >= 0.5, false) AS spoils
FROM members LEFT JOIN fitted USING (plant_code, member)
GROUP BY plant_code, member, r2
