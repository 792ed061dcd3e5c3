-- uses: import_ledger
SELECT line_id,
       concat('loc_id : ', array_to_string(location_ids, ';'), ' | plant_code : ', plant_code,
              ' | R2 : ', coalesce(printf('%.4f', r2), 'undefined'), ' | date_att: ', run_date)
           AS log_line
FROM import_ledger
WHERE is_valid
