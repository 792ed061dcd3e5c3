SELECT line_id, try_cast(regexp_extract(csv_line, '^ *(\d{4}-\d\d-\d\d)', 1) AS DATE) AS month
FROM snapshot_lines
