"""Least absolute deviations (LAD) regression, which is robust to a few outlier months."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE_FIELDS = ["slope", "intercept", "mean_abs_error"]


def fit_lad_line(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Return the exact LAD slope, intercept and mean absolute residual for a short series.

    At least one optimal line passes through a data point. For a given point, the optimal slope is
    the median of the slopes to the other points, weighted by their distance along x.
    """
    dx, dy = x - x[:, None], y - y[:, None]
    slopes = np.divide(dy, dx, out=np.zeros_like(dy), where=dx != 0)
    order = slopes.argsort(axis=1)
    cum_weights = np.take_along_axis(np.abs(dx), order, axis=1).cumsum(axis=1)
    pivots = np.arange(len(x))
    median_slopes = slopes[
        pivots, order[pivots, (cum_weights >= cum_weights[:, -1:] / 2).argmax(axis=1)]
    ]
    errors = np.abs(dy - median_slopes[:, None] * dx).mean(axis=1)
    best = errors.argmin()
    return median_slopes[best], y[best] - median_slopes[best] * x[best], errors[best]


def robust_line(xs: Column | str, ys: Column | str) -> Column:
    """Fit a LAD line to two equal-length array columns, returning a struct of ``LINE_FIELDS``."""

    @F.pandas_udf(", ".join(f"{name} double" for name in LINE_FIELDS))
    def fit(xs: pd.Series, ys: pd.Series) -> pd.DataFrame:
        lines = [fit_lad_line(x.astype(float), y.astype(float)) for x, y in zip(xs, ys)]
        return pd.DataFrame(lines, columns=LINE_FIELDS)

    return fit(xs, ys)


def fit_plants(aligned: DataFrame) -> DataFrame:
    """Fit a LAD regression of measured on reported volume for each plant."""
    months = F.expr(
        "sort_array(collect_list(struct(month, reported, measured))) AS months"
    )
    return (
        aligned.groupBy("plant_code")
        .agg(F.count("*").alias("n_months"), months)
        .withColumn("line", robust_line("months.reported", "months.measured"))
        .select("plant_code", "n_months", "line.*")
    )
