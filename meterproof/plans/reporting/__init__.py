"""Jobs that fetch, validate and update the monthly consumption reported by plants."""
