"""Data quality checks for input table issues that distort an audit."""
