-- uses: consolidate_ledger
SELECT date_attr, plant_code, loc_id, r2_text AS "R2", status FROM consolidate_ledger
