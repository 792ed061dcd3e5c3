"""Metered volumes: snapshots, monthly totals and breakdowns by destination."""
