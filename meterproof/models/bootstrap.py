"""Bootstrap confidence intervals for plant scores, obtained by resampling months."""

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterproof.matching.vectors import correlation_from_centred_sums
from meterproof.operators.scoring import LOW_OVERLAP_MONTHS

N_DRAWS = 2_000
PERCENTILES = (5, 95)


def draw_counts(n_months: int, seed: int) -> np.ndarray:
    """Return how many times each month occurs in each resample, drawn with replacement."""
    rng = np.random.default_rng([seed % 2**64, n_months])
    return rng.multinomial(n_months, np.full(n_months, 1 / n_months), N_DRAWS).astype(
        float
    )


def bootstrap_scores(x: np.ndarray, y: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the R-squared of every resample from weighted sums.

    Constant resamples are detected from the ranks of the values, because rank sums are exact.
    """
    rank_x, rank_y = (np.searchsorted(np.sort(values), values) for values in (x, y))
    variables = np.array([x - np.median(x), y - np.median(y), rank_x, rank_y])
    totals = (
        np.vstack([variables, variables**2, variables[0] * variables[1]]) @ counts.T
    )
    sums = totals[:4]
    squares = totals[4:8]
    products = totals[8]
    sxx, syy, rank_sxx, rank_syy = len(x) * squares - sums**2
    sxy = len(x) * products - sums[0] * sums[1]
    return np.where(
        (rank_sxx > 0) & (rank_syy > 0),
        correlation_from_centred_sums(sxy, sxx, syy) ** 2,
        0.0,
    )


def score_intervals(scored: DataFrame, threshold: float, seed: int) -> DataFrame:
    """Bootstrap ``r2_low`` and ``r2_high`` per plant, flagging intervals that span the threshold.

    Resamples depend only on the seed and the number of months, so partitioning cannot change them.
    """

    @F.pandas_udf("r2_low double, r2_high double")
    def compute_interval(xs: pd.Series, ys: pd.Series) -> pd.DataFrame:
        cached_draw_counts = cache(draw_counts)
        scores = (
            bootstrap_scores(x, y, cached_draw_counts(len(x), seed))
            for x, y in zip(xs, ys)
        )
        intervals = [
            np.percentile(plant_scores, PERCENTILES) for plant_scores in scores
        ]
        return pd.DataFrame(intervals, columns=["r2_low", "r2_high"])

    months = F.expr(
        "sort_array(collect_list(struct(month, reported, measured))) AS months"
    )
    return (
        scored.where(F.col("n_months") > LOW_OVERLAP_MONTHS)
        .groupBy("plant_code", "n_months", "r2")
        .agg(months)
        .withColumn("range", compute_interval("months.reported", "months.measured"))
        .select("plant_code", "n_months", "r2", "range.*")
        .withColumn(
            "borderline",
            (F.col("r2_low") < threshold) & (F.col("r2_high") >= threshold),
        )
    )
