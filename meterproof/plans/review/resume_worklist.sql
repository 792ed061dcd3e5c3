-- uses: review_worklist
SELECT *
FROM review_worklist AS w
WHERE NOT EXISTS (
    SELECT 1
    FROM review_checks AS c
    WHERE c.plant_code = w.plant_code
      AND try_cast(regexp_extract(c.loc_id, '^(\d{1,18})(;|$)', 1) AS BIGINT)
          IS NOT DISTINCT FROM try_cast(regexp_extract(w.loc_id, '^(\d{1,18})(;|$)', 1) AS BIGINT)
)
