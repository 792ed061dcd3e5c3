"""Data sources and sinks: files, stored tables, a database and a web service."""
