WITH split AS (
    SELECT line_id, [trim(piece, ' ') FOR piece IN string_split(csv_line, ',')] AS f
    FROM snapshot_lines
    WHERE trim(csv_line, ' ') <> '' AND csv_line <> 'month,location_id,plant_code,measured'
), judged AS (
    SELECT *,
           CASE WHEN len(f) <> 4 THEN 'field_count'
                WHEN NOT regexp_matches(f[1], '^\d{4}-\d\d-\d\d') OR f[1] LIKE '0000%'
                     OR try_cast(f[1][:10] AS DATE) IS NULL THEN 'bad_date'
                WHEN NOT regexp_full_match(f[2] || ',' || f[3], '\d{1,18},\d{1,18}') THEN 'bad_id'
                WHEN NOT regexp_full_match(f[4], '|NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                     THEN 'bad_number' END AS problem
    FROM split
)
SELECT line_id,
       if(problem IS NULL, try_cast(f[1][:10] AS DATE), NULL) AS month,
       if(problem IS NULL, try_cast(f[2] AS BIGINT), NULL) AS location_id,
       if(problem IS NULL, try_cast(f[3] AS BIGINT), NULL) AS plant_code,
       if(problem IS NULL AND f[4] <> 'NaN', try_cast(f[4] AS DOUBLE), NULL) AS measured,
       problem
FROM judged
