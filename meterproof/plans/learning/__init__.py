"""Models trained on flows, reports and analyst findings."""
