"""Brute-force reference implementations of the searches, and loaders for their input series."""

from collections import defaultdict
from functools import cache

import numpy as np

from tests.compare import run_definition


def correlation(x, y):
    """Return the number of keys two series share and their Pearson correlation over those keys."""
    common_keys = sorted(x.keys() & y.keys())
    a = np.array([x[key] for key in common_keys], float)
    b = np.array([y[key] for key in common_keys], float)
    return len(common_keys), (
        np.corrcoef(a, b)[0, 1] if common_keys and np.ptp(a) and np.ptp(b) else 0.0
    )


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


@cache
def series(name, key, value, data_dir):
    """Run a SQL definition and return its non-null values, indexed by key and month."""
    series_by_key = defaultdict(dict)
    for row in run_definition(name, data_dir):
        if row[value] is not None:
            series_by_key[row[key]][row["month"]] = row[value]
    return series_by_key


def reported(data_dir):
    return series("load_reported_series", "plant_code", "reported", data_dir)


@cache
def scores(data_dir):
    return {row["plant_code"]: row for row in run_definition("score_plants", data_dir)}


@cache
def aligned(data_dir):
    """Return the reported and measured arrays for each scored plant."""
    rows_by_plant = group_rows(run_definition("aligned_months", data_dir), "plant_code")
    return {
        plant_code: np.array(
            [(row["reported"], row["measured"]) for row in rows_by_plant[plant_code]],
            float,
        ).T
        for plant_code, score in scores(data_dir).items()
        if score["r2"] is not None
    }


def greedy_matching(pairs):
    meter_by_plant, assigned_meters = {}, set()
    for pair in sorted(
        pairs, key=lambda p: (-round(p["r"], 9), p["plant_code"], p["location_id"])
    ):
        if (
            pair["plant_code"] not in meter_by_plant
            and pair["location_id"] not in assigned_meters
        ):
            meter_by_plant[pair["plant_code"]] = pair["location_id"]
            assigned_meters.add(pair["location_id"])
    return meter_by_plant


def score_meter_set(reported_series, meter_ids, series_by_meter):
    monthly_totals = defaultdict(int)
    for meter_id in meter_ids:
        for month, value in series_by_meter.get(meter_id, {}).items():
            monthly_totals[month] += value
    n_months, r = correlation(reported_series, monthly_totals)
    return r if n_months >= 12 else -1.0


def great_circle_km(point_a, point_b):
    (lat_a, lon_a), (lat_b, lon_b) = np.radians(point_a), np.radians(point_b)
    haversine = np.sin((lat_a - lat_b) / 2) ** 2
    haversine += np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_a - lon_b) / 2) ** 2
    return 2 * 6371 * np.arcsin(min(1, np.sqrt(haversine)))
