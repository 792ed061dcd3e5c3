-- uses: consolidate_ledger
SELECT * EXCLUDE (line_id) FROM consolidate_ledger
