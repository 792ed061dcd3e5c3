-- uses: consolidate_ledger
SELECT line_id, r2_text, status FROM consolidate_ledger
