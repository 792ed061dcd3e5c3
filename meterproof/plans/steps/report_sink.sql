-- uses: review_worklist
SELECT * EXCLUDE (line_id) FROM review_worklist
