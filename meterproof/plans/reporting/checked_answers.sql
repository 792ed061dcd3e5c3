-- Every answer of the service, first or later, with its first series and the problem with it.
WITH answers AS (
    SELECT NULL::BIGINT AS fetch_id, plant_code, fetched_at, body, fetch_error FROM series_payloads
    UNION ALL
    SELECT fetch_id, plant_code, fetched_at, body, fetch_error FROM series_refetches
), documents AS (
    SELECT *, try_cast(regexp_replace(body, '^\x{FEFF}', '') AS JSON) AS doc FROM answers
), entries AS (
    SELECT *, coalesce(json_array_length(doc, '$.series'), 0) > 0 AS has_entry,
           doc ->> '$.series[0].lat' AS lat, doc ->> '$.series[0].lon' AS lon,
           doc ->> '$.series[0].start' AS start_period, doc ->> '$.series[0].end' AS end_period,
           json_type(doc, '$.series[0].data') AS data_type,
           json_extract(doc, '$.series[0].data[*]') AS pairs
    FROM documents
), listed AS (
    SELECT *, [pair ->> 0 FOR pair IN pairs] AS periods,
           [if(regexp_full_match(pair ->> 1, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
               try_cast(pair ->> 1 AS DOUBLE), NULL) FOR pair IN pairs] AS amounts
    FROM entries
)
SELECT fetch_id, plant_code, fetched_at, has_entry, lat, lon, start_period, end_period, periods,
       amounts,
       CASE WHEN fetch_error IS NOT NULL OR body IS NULL THEN 'fetch_failed'
            WHEN NOT has_entry THEN 'no_entry'
            WHEN NOT coalesce(
                     regexp_full_match(lat, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                     AND regexp_full_match(lon, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                     AND start_period IS NOT NULL AND end_period IS NOT NULL
                     AND data_type = 'ARRAY'
                     AND len([1 FOR pair IN pairs IF json_array_length(pair) = 2]) = len(pairs),
                     false) THEN 'bad_field'
            WHEN len(list_distinct([p[:6] FOR p IN periods
                                    IF regexp_matches(p, '^\d{4}(0[1-9]|1[0-2])')
                                       AND p NOT LIKE '0000%'])) < len(pairs) THEN 'bad_period'
       END AS problem
FROM listed
