-- uses: answer_points, load_reported_series
WITH winners AS (
    SELECT * FROM answer_points
    QUALIFY row_number() OVER (PARTITION BY plant_code, month
                               ORDER BY fetched_at DESC, fetch_id DESC NULLS LAST) = 1
)
SELECT plant_code, month, winners.reported, fetch_id,
       CASE WHEN earlier.pos IS NULL THEN 'inserted'
            WHEN winners.reported IS DISTINCT FROM earlier.reported THEN 'updated'
            ELSE 'unchanged' END AS change
FROM winners LEFT JOIN load_reported_series AS earlier USING (plant_code, month)
