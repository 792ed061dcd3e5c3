SELECT log_name, log_line FROM ledger_lines
