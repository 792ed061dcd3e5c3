"""Column expressions for dates, log text and statistics. All run natively in the JVM."""
