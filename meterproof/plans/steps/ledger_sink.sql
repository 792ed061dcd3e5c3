SELECT log_name, log_line, count(*) AS n_copies FROM ledger_lines GROUP BY ALL
