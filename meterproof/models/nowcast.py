"""Estimate consumption for months whose official reports have not been published yet."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterproof.functions.stats import MIN_MONTHS, is_constant
from meterproof.models.robust_line import robust_line

# Caps the meter-based forecast at this multiple of the plant's historical maximum. Plants do not
# burn much more than that maximum, so a higher nomination is treated as a typo.
HEADROOM = 1.5


def nowcast(aligned: DataFrame, first_month: date) -> DataFrame:
    """Return ``predicted`` and the least-squares ``baseline`` for months from ``first_month`` on.

    Two forecasts are fitted on each plant's earlier months: a robust regression on metered volume,
    and the median for the calendar month. They are weighted by inverse squared error, so a plant
    with wrongly mapped meters falls back on the seasonal forecast. Reports from ``first_month`` on
    are masked up front to prevent leakage.
    """
    is_forecast_month = F.col("month") >= first_month
    season_window = Window.partitionBy("plant_code", F.month("month"))
    known = F.col("known")
    n_known = F.count("known").over(season_window)
    leave_one_out_mean = F.try_divide(
        F.sum("known").over(season_window) - known, n_known - 1
    )
    months = aligned.withColumn(
        "known", F.when(~is_forecast_month, F.col("reported"))
    ).withColumns(
        {
            "usual": F.median("known").over(season_window),
            "season_miss": F.abs(known - leave_one_out_mean),
        }
    )
    is_measured_constant = is_constant("if(known IS NULL, NULL, measured)")
    forecast_inputs = F.struct("month", "reported", "measured", "usual")
    plants = (
        months.groupBy("plant_code")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(month, measured, known)) "
                "FILTER (WHERE known IS NOT NULL)) AS past"
            ),
            F.collect_list(F.when(is_forecast_month, forecast_inputs)).alias("later"),
            F.expr("coalesce(avg(season_miss), stddev(known)) AS season_error"),
            F.expr("avg(known) AS mean_known"),
            F.expr("regr_avgx(known, measured) AS mean_measured"),
            F.when(is_measured_constant, 0.0)
            .otherwise(F.regr_slope("known", "measured"))
            .alias("plain_slope"),
        )
        .filter(F.size("past") >= MIN_MONTHS)
        .withColumn("line", robust_line("past.measured", "past.known"))
    )
    return (
        plants.select("*", F.inline("later"))
        .selectExpr(
            "*",
            f"least(line.slope * measured + line.intercept, {HEADROOM} * array_max(past.known)) "
            "AS metered",
            "coalesce(try_divide(pow(season_error, 2), "
            "pow(season_error, 2) + pow(line.mean_abs_error, 2)), 1D) AS trust",
        )
        .selectExpr(
            "plant_code",
            "month",
            "reported",
            "greatest(trust * metered + (1 - trust) * nvl(usual, mean_known), 0D) AS predicted",
            "greatest(mean_known + plain_slope * (measured - mean_measured), 0D) AS baseline",
        )
    )


def error_report(predictions: DataFrame) -> DataFrame:
    """Compute the total absolute error of the model and of the baseline on the held-out months."""
    return predictions.agg(
        F.expr("count(reported) AS n_months"),
        F.expr("sum(abs(predicted - reported)) AS model_error"),
        F.expr("sum(abs(baseline - reported)) AS baseline_error"),
    )
