-- uses: build_snapshot
SELECT month, count(*) AS n_rows, sum(measured)::BIGINT AS measured
FROM build_snapshot
GROUP BY month
