"""Estimate the share of each meter's gas that a plant burns, using non-negative least squares."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterproof.functions.stats import MIN_MONTHS
from meterproof.matching.shortlists import Selection, select_targets
from meterproof.matching.tiles import TileSize
from meterproof.matching.vectors import MeterMatrix, collect_series
from meterproof.operators.skew import skew_aware_join
from meterproof.settings import DateWindow
from meterproof.sources.scratch import materialize

OUTCOME_SCHEMA = "location_ids:array<bigint>, weights:array<double>, explained:double"
TOLERANCE = 1e-12


def location_weights(
    snapshot: DataFrame,
    scored: DataFrame,
    window: DateWindow,
    tile_size: TileSize = TileSize(),
) -> DataFrame:
    """Return ``plant_code, location_id, weight, explained`` for scored multi-location plants.

    An optimal fit needs no more meters than there are months, so a plant whose meters span several
    tiles is solved exactly by carrying the selected meters from tile to tile.
    """
    series = collect_series("measured", window).alias("series")
    links = materialize(snapshot.groupBy("plant_code", "location_id").agg(series))
    multi_location_plants = (
        links.groupBy("plant_code").count().filter(F.col("count") > 1)
    )
    plants = (
        scored.filter(F.col("n_months") >= MIN_MONTHS)
        .groupBy("plant_code")
        .agg(collect_series("reported", window).alias("reported"))
        .join(multi_location_plants, "plant_code", "left_semi")
        .selectExpr("plant_code AS area", "plant_code AS id", "reported")
    )
    meters = skew_aware_join(links, multi_location_plants, "plant_code", "left_semi")
    meters = meters.selectExpr("plant_code AS area", "location_id AS id", "series")
    fitted = select_targets(
        plants, meters, _fit_plant_weights, OUTCOME_SCHEMA, window.n_months, tile_size
    )
    fitted = fitted.withColumnRenamed("id", "plant_code")
    return skew_aware_join(links.drop("series"), fitted, "plant_code").selectExpr(
        "plant_code",
        "location_id",
        "coalesce(map_from_arrays(location_ids, weights)[location_id], 0D) AS weight",
        "explained",
    )


def _fit_plant_weights(
    plant: dict, meters: MeterMatrix, is_offered: np.ndarray
) -> Selection:
    has_report = ~np.isnan(plant["reported"])
    reported = plant["reported"][has_report]
    volumes = meters.values[:, has_report].T * is_offered
    weights = non_negative_least_squares(volumes, reported)
    selected = np.flatnonzero(weights)
    total_ss = reported @ reported
    residual_ss = np.sum((reported - volumes @ weights) ** 2)
    explained = float(1 - residual_ss / total_ss) if 0 < total_ss < np.inf else None
    outcome = {
        "location_ids": meters.ids[selected],
        "weights": weights[selected],
        "explained": explained,
    }
    return Selection([round((explained or 0) / TOLERANCE)], selected.tolist(), outcome)


def non_negative_least_squares(columns: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the non-negative weights that minimize ``||columns @ weights - target||``.

    Uses the active-set method of Lawson and Hanson (Solving Least Squares Problems, 1974). Columns
    are normalized to unit length so that selection does not favour high-volume meters.
    """
    weights = np.zeros(columns.shape[1])
    target_norm = np.linalg.norm(target)
    if not 0 < target_norm < np.inf:
        return weights
    column_norms = np.linalg.norm(columns, axis=0)
    column_norms[column_norms == 0] = 1
    columns = columns / column_norms
    target = target / target_norm
    residual = target
    while True:
        neg_gradient = np.where(weights > 0, 0, columns.T @ residual)
        if neg_gradient.max() <= TOLERANCE:
            break
        trial_weights = _refit_with_column(
            columns, target, weights, int(neg_gradient.argmax())
        )
        trial_residual = target - columns @ trial_weights
        if trial_residual @ trial_residual >= residual @ residual:
            break
        weights, residual = trial_weights, trial_residual
    return weights * target_norm / column_norms


def _refit_with_column(
    columns: np.ndarray, target: np.ndarray, weights: np.ndarray, new_idx: int
) -> np.ndarray:
    """Refit with column ``new_idx`` added, dropping any column whose weight falls to 0."""
    active = weights > 0
    active[new_idx] = True
    while True:
        unconstrained = np.zeros_like(weights)
        unconstrained[active] = np.linalg.lstsq(columns[:, active], target)[0]
        negative_idx = np.flatnonzero(unconstrained < 0)
        if not negative_idx.size:
            return unconstrained
        step_sizes = weights[negative_idx] / (
            weights[negative_idx] - unconstrained[negative_idx]
        )
        weights = np.maximum(weights + step_sizes.min() * (unconstrained - weights), 0)
        active[negative_idx[step_sizes.argmin()]] = False
