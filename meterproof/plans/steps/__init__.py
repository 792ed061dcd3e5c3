"""Individual audit steps, each run over the full tables, for tracing a value to its source."""
