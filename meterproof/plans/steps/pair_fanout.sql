-- uses: reconcile_pairs
SELECT * EXCLUDE (log_line) FROM reconcile_pairs
