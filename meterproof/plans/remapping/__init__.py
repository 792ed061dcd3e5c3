"""Jobs that search for improvements to the audited mapping."""
