-- uses: log_fields
SELECT line_id, log_name AS verdict, is_valid, plant_code,
       [id::BIGINT FOR id IN string_split(loc_id, ';') IF regexp_full_match(id, '\d{1,18}')]
           AS location_ids,
       r2, date_attr AS run_date
FROM log_fields
WHERE is_valid
UNION ALL BY NAME
SELECT line_id, log_name AS verdict, is_valid FROM log_fields WHERE NOT is_valid
