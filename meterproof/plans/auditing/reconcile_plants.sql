-- uses: score_plants, log_fields
SELECT plant_code, loc_id, r2, verdict, reason,
       CASE WHEN verdict <> 'pending' THEN
           printf('loc_id : %s | plant_code : %d | R2 : %s | date_att: 2020-01-31',
                  loc_id, plant_code, coalesce(printf('%.4f', r2), 'undefined')) END AS log_line
FROM score_plants ANTI JOIN log_fields USING (plant_code)
