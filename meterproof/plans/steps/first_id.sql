-- uses: consolidate_ledger
SELECT line_id, loc_id,
       try_cast(regexp_extract(loc_id, '^(\d{1,18})(;|$)', 1) AS BIGINT) AS location_id
FROM consolidate_ledger
