-- uses: consolidate_ledger, resume_worklist
SELECT * FROM consolidate_ledger SEMI JOIN resume_worklist USING (line_id)
