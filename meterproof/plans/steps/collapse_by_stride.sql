-- uses: stride_groups
SELECT * FROM stride_groups
