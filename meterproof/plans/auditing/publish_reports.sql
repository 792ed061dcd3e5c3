-- uses: build_snapshot, audit_end_to_end
SELECT plant_code, count(month) AS n_snapshot, sum(measured)::BIGINT AS measured,
       count(analyst) AS n_results, count(analyst) AS n_worklist
FROM (FROM build_snapshot UNION ALL BY NAME FROM audit_end_to_end)
GROUP BY plant_code
