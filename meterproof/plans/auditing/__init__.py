"""The core audit: align reported and metered volumes, score them and log verdicts."""
