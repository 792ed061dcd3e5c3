-- uses: posted_volumes
SELECT month, location_id, plant_code, sum(volume)::BIGINT AS measured,
       (sum(volume) FILTER (posted_at < TIMESTAMP '2018-01-01'))::BIGINT AS first_measured,
       CASE WHEN min(posted_at) >= TIMESTAMP '2018-01-01' THEN 'inserted'
            WHEN measured IS DISTINCT FROM first_measured THEN 'updated'
            ELSE 'unchanged' END AS change
FROM posted_volumes
GROUP BY month, location_id, plant_code
