-- The four fields of every log line, and whether the line is valid.
WITH split AS (
    SELECT *, [trim(string_split(piece, ':')[2], ' ' || chr(9))
               FOR piece IN string_split(log_line, '|')] AS f
    FROM ledger_lines
)
SELECT line_id, log_name, log_line, f[1] AS loc_id, f[2] AS plant_text, f[3] AS r2_text,
       f[4] AS date_text,
       if(regexp_full_match(f[2], '\d{1,18}'), try_cast(f[2] AS BIGINT), NULL) AS plant_code,
       if(regexp_full_match(f[3], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
          try_cast(f[3] AS DOUBLE), NULL) AS r2,
       if(regexp_full_match(f[4], '\d{4}-\d\d-\d\d') AND f[4] NOT LIKE '0000%',
          try_cast(f[4] AS DATE), NULL) AS date_attr,
       list_count(f[:4]) = 4 AND plant_code IS NOT NULL AS is_valid
FROM split
