"""Regression diagnostics: linear fits, outliers, drift, lags, seasonality and structural breaks.

All inputs have one row per plant and month, so a plant's window partition is bounded by the number
of months, regardless of how many meters or nominations the plant has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from meterproof.functions.dates import month_number
from meterproof.functions.stats import (
    MIN_MONTHS,
    RANK_DECIMALS,
    correlation,
    is_constant,
    r_squared,
)
from meterproof.operators.scoring import LOW_OVERLAP_MONTHS

HAS_RESIDUALS_CONDITION = f"n_months >= {MIN_MONTHS} AND r2 > 0 AND r2 < 0.999999"
BREAK_TOLERANCE = 1e-9


def _plant_window() -> WindowSpec:
    return Window.partitionBy("plant_code")


def regression_fit(aligned: DataFrame, threshold: float) -> DataFrame:
    """Compute each plant's least-squares fit of measured on reported and signed correlation."""
    x_is_constant = is_constant("reported")
    y_is_constant = is_constant("measured")
    slope = F.when(y_is_constant, 0.0).otherwise(F.regr_slope("measured", "reported"))
    intercept = F.when(y_is_constant, F.min("measured")).otherwise(
        F.regr_intercept("measured", "reported")
    )
    fits = aligned.groupBy("plant_code").agg(
        F.expr("count(*) AS n_months"),
        F.when(~x_is_constant, slope).alias("slope"),
        F.when(~x_is_constant, intercept).alias("intercept"),
        correlation("reported", "measured").alias("r"),
        F.expr("try_divide(sum(measured), sum(reported)) AS volume_ratio"),
        F.expr("count(reported) = count(*) AS is_scored"),
    )
    is_inverted = (F.col("r") < 0) & (F.pow("r", 2) >= threshold)
    return (
        fits.filter("is_scored").drop("is_scored").withColumn("inverted", is_inverted)
    )


def residual_outliers(scored: DataFrame, limit: float = 3.0) -> DataFrame:
    """Return months more than ``limit`` standard errors from their plant's regression line."""
    window = _plant_window()
    x, y = (F.col(name) - F.avg(name).over(window) for name in ("reported", "measured"))
    residual = y - F.regr_slope("measured", "reported").over(window) * x
    std_error = F.sqrt(
        F.expr("sum(residual * residual)").over(window) / F.expr("n_months - 2")
    )
    return (
        scored.filter(HAS_RESIDUALS_CONDITION)
        .withColumn("residual", residual)
        .withColumn("z", F.try_divide("residual", std_error))
        .filter(F.abs("z") > limit)
        .select("plant_code", "month", "reported", "measured", "residual", "z")
    )


def rolling_agreement(aligned: DataFrame, span: int = 12) -> DataFrame:
    """Compute R-squared over a rolling window of ``span`` calendar months ending at each month."""
    window = _plant_window().orderBy(month_number("month")).rangeBetween(1 - span, 0)
    n_months = F.count("*").over(window)
    is_scored = (n_months > LOW_OVERLAP_MONTHS) & (
        F.count("reported").over(window) == n_months
    )
    r2 = F.when(is_scored, r_squared("reported", "measured", window))
    return aligned.select(
        "plant_code", "month", n_months.alias("n_months"), r2.alias("r2")
    )


def lagged_agreement(months: DataFrame, max_lag: int = 3) -> DataFrame:
    """Find the reporting lag, in months, that maximizes each plant's R-squared.

    Expects the output of ``scoring.outer_join_monthly_series``, which retains reported months
    outside the date window.
    """
    month_window = _plant_window().orderBy("number")
    lagged_reports = [
        F.max("reported").over(month_window.rangeBetween(lag, lag))
        for lag in range(-max_lag, max_lag + 1)
    ]
    by_lag = (
        months.withColumn("number", month_number("month"))
        .withColumn("shifted", F.array(*lagged_reports))
        .filter("measured IS NOT NULL")
        .selectExpr(
            "plant_code", "measured", "posexplode(shifted) AS (place, reported)"
        )
        .groupBy("plant_code", F.expr(f"place - {max_lag} AS lag"))
        .agg(
            F.expr("count(reported) AS n_months"),
            r_squared("reported", "measured").alias("r2"),
        )
        .filter(f"n_months >= {MIN_MONTHS}")
    )
    rank_key = f"struct(round(r2, {RANK_DECIMALS}), -abs(lag), -lag)"
    return (
        by_lag.groupBy("plant_code")
        .agg(
            F.expr(f"max_by(struct(lag, n_months, r2), {rank_key}) AS best"),
            F.expr("max(r2) FILTER (WHERE lag = 0) AS unlagged_r2"),
        )
        .selectExpr(
            "plant_code",
            "best.lag AS best_lag",
            "best.n_months",
            "best.r2 AS best_r2",
            "unlagged_r2",
        )
    )


def deseasonalized_agreement(scored: DataFrame, threshold: float) -> DataFrame:
    """Compute R-squared after subtracting the calendar-month mean from each series."""
    season_window = Window.partitionBy("plant_code", "season")
    deseasonalized = {
        name: F.when(is_constant(name, season_window), 0.0).otherwise(
            F.col(name) - F.avg(name).over(season_window)
        )
        for name in ("reported", "measured")
    }
    seasonal_only = (F.col("r2") >= threshold) & (F.col("adjusted_r2") < threshold)
    return (
        scored.filter(f"n_months >= {2 * MIN_MONTHS}")
        .withColumn("season", F.month("month"))
        .withColumns(deseasonalized)
        .groupBy("plant_code")
        .agg(
            F.max("r2").alias("r2"),
            r_squared("reported", "measured").alias("adjusted_r2"),
        )
        .withColumn("seasonal_only", seasonal_only)
    )


def _residual_sum_of_squares(window: WindowSpec) -> Column:
    """Return the residual sum of squares of a line fitted to the rows in ``window``."""
    total_sum_of_squares = F.regr_syy("measured", "reported").over(window)
    return total_sum_of_squares * (1 - r_squared("reported", "measured", window))


def agreement_break(scored: DataFrame, threshold: float) -> DataFrame:
    """Find the best breakpoint of a two-segment fit for each plant with ``0 < r2 < threshold``.

    Forward and backward running aggregates compute the cost of every split in a single pass.
    """
    window = _plant_window()
    before = window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    after = window.orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, 0)
    below_threshold = scored.filter((F.col("r2") > 0) & (F.col("r2") < threshold))
    splits = below_threshold.select(
        "plant_code",
        F.col("month").alias("break_month"),
        r_squared("reported", "measured", before).alias("r2_before"),
        r_squared("reported", "measured", after).alias("r2_after"),
        (_residual_sum_of_squares(before) + _residual_sum_of_squares(after)).alias(
            "cost"
        ),
        (_residual_sum_of_squares(window) * BREAK_TOLERANCE).alias("slack"),
        F.least(F.count("*").over(before), F.count("*").over(after)).alias("n_shorter"),
    ).filter(f"n_shorter >= {MIN_MONTHS}")
    return (
        splits.withColumn("least_cost", F.min("cost").over(window))
        .filter("cost <= least_cost + slack")
        .groupBy("plant_code")
        .agg(F.expr("min(struct(break_month, r2_before, r2_after)) AS earliest"))
        .select("plant_code", "earliest.*")
    )
