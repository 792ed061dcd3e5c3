"""Predict which meters in a plant's county supply it, using analyst-approved links as labels."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterproof.functions.stats import MIN_MONTHS
from meterproof.matching.counties import Counties
from meterproof.matching.tiles import Tile, TileSearch, TileSize
from meterproof.matching.vectors import correlate_all
from meterproof.models.logistic import split_by_date, with_probability
from meterproof.sources.scratch import materialize

POWER_PLANT_TYPE = 1
L2_PENALTY = 1e-3
FEATURES = {
    "closeness": "atanh(0.999 * r)",
    "closeness_of_changes": "atanh(0.999 * r_changes)",
    "excess_volume": "greatest(log_size, 0D)",
    "missing_volume": "greatest(-log_size, 0D)",
    "is_plant_meter": f"double(facility_id <=> {POWER_PLANT_TYPE})",
}
PAIR_SCHEMA = (
    "plant_code bigint, location_id bigint, facility_id bigint, r double, r_changes double, "
    "log_size double"
)


def _compute_tile_features(tile: Tile) -> dict:
    reported = tile.seekers["reported"]
    measured = tile.targets["series"]
    n, r = correlate_all(reported, measured)
    pair_idx = plant_idx, meter_idx = np.nonzero(n >= MIN_MONTHS)
    reported_totals = (
        np.abs(np.nan_to_num(reported, posinf=0, neginf=0)) @ np.isfinite(measured).T
    )
    measured_totals = np.isfinite(reported) @ np.abs(np.nan_to_num(measured)).T
    return {
        "plant_code": tile.seekers["id"][plant_idx],
        "location_id": tile.targets["id"][meter_idx],
        "facility_id": tile.targets["facility_id"][meter_idx],
        "r": r[pair_idx],
        "r_changes": correlate_all(np.diff(reported), np.diff(measured))[1][pair_idx],
        "log_size": np.clip(
            np.log1p(measured_totals[pair_idx]) - np.log1p(reported_totals[pair_idx]),
            -4,
            4,
        ),
    }


def pair_features(counties: Counties, tile_size: TileSize = TileSize()) -> DataFrame:
    """Compute ``r`` and the ``FEATURES`` for same-county plant-meter pairs with a year of overlap.

    Features use only the two series and the meter's facility type, never the existing mapping.
    """
    plants = counties.plants_by_area(
        counties.reports.filter(F.size("reported") >= MIN_MONTHS)
    )
    search = TileSearch(
        _compute_tile_features, PAIR_SCHEMA, counties.window.n_months, tile_size
    )
    pairs = search.run(plants, counties.meters_by_area())
    features = (f"{formula} AS {name}" for name, formula in FEATURES.items())
    return pairs.selectExpr("plant_code", "location_id", "r", *features)


def predict_matches(
    pairs: DataFrame, findings: DataFrame, checks: DataFrame, first_test_day: date
) -> DataFrame:
    """Add ``split``, ``label`` and ``p_match``.

    A plant is labelled if one of its pairs is approved, and is used for training if it was first
    assigned for review before ``first_test_day``.
    """
    join_keys = ["plant_code", "location_id"]
    approved = (
        findings.filter("finding = 'approved'")
        .selectExpr(*join_keys, "1D AS label")
        .distinct()
    )
    labelled = materialize(
        pairs.join(approved, join_keys, "left").fillna({"label": 0.0})
    )
    first_checks = (
        checks.groupBy("plant_code")
        .agg(F.min("assigned_on").alias("assigned_on"))
        .join(labelled.filter("label = 1"), "plant_code", "left_semi")
    )
    examples = labelled.join(first_checks, "plant_code", "left").withColumn(
        "split", split_by_date("assigned_on", first_test_day)
    )
    return with_probability(examples, list(FEATURES), "p_match", L2_PENALTY)


def hit_rates(predictions: DataFrame) -> DataFrame:
    """Compute the top-1 hit rate on test plants, ranking meters by the model and by correlation."""
    return (
        predictions.filter("split = 'test'")
        .groupBy("plant_code")
        .agg(
            F.expr("min_by(label, struct(-p_match, location_id)) AS model_hit"),
            F.expr("min_by(label, struct(-r, location_id)) AS correlation_hit"),
        )
        .agg(
            F.expr("count(*) AS n_plants"),
            F.expr("avg(model_hit) AS model_hit_rate"),
            F.expr("avg(correlation_hit) AS correlation_hit_rate"),
        )
    )
