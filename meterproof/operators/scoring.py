"""Align measured and reported monthly volumes and score how well they agree.

The two sides are unioned and grouped instead of joined. This sums a plant's locations and aligns
its months in a single shuffle, with map-side partial aggregation however many meters a plant has.
It also retains the unmatched months, which are needed to explain a missing score.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterproof.functions.stats import PENDING, classify_score, r_squared, steady_sum
from meterproof.functions.text import format_score, join_ids
from meterproof.operators.columns import with_columns_evaluated_once
from meterproof.operators.skew import skew_aware_join

LOW_OVERLAP_MONTHS = 5
LOCATION_IDS_AGG = "sort_array(collect_list(location_id)) AS location_ids"

# Title templates for the per-plant and per-link (live audit) charts, and their shared caption.
CHART_TITLE = "Location ID: [%s] Plant code: %d"
LIVE_CHART_TITLE = "Location ID: %d Plant code: %d"
CHART_CAPTION = "$R^2$ = %s"


def sum_across_locations(volumes: DataFrame) -> DataFrame:
    """Return ``plant_code, month, measured``, summed across each plant's locations."""
    mapped = volumes.filter("plant_code IS NOT NULL")
    return mapped.groupBy("plant_code", "month").agg(
        F.sum("measured").alias("measured")
    )


def outer_join_monthly_series(
    volumes: DataFrame,
    reported: DataFrame,
    measures: Sequence[str] = ("measured",),
    keys: Sequence[str] = ("plant_code", "month"),
) -> DataFrame:
    """Return one row per plant and month present in either input.

    Each measure is summed over the rows of ``volumes``. ``is_metered`` and ``is_reported`` indicate
    which inputs have a row, even if its value is null.
    """
    left = volumes.filter("plant_code IS NOT NULL").selectExpr(
        *keys, *measures, "true AS metered"
    )
    right = reported.selectExpr("plant_code", "month", "reported", "false AS metered")
    dtypes = dict(left.dtypes)
    sums = [
        (steady_sum if dtypes[m] == "double" else F.sum)(m).alias(m) for m in measures
    ]
    return (
        left.unionByName(right, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.expr("max(reported) AS reported"),
            *sums,
            F.expr("any(metered) AS is_metered"),
            F.expr("any(NOT metered) AS is_reported"),
        )
    )


def filter_common_months(months: DataFrame) -> DataFrame:
    """Filter :func:`outer_join_monthly_series` output to the months present on both sides.

    The measured value must be non-null; the reported value may be null.
    """
    return months.filter("is_reported AND measured IS NOT NULL")


def align_monthly_series(snapshot: DataFrame, reported: DataFrame) -> DataFrame:
    """Return ``reported, measured, n_locations`` for the plant months present in both inputs."""
    volumes = snapshot.withColumn("n_locations", F.expr("if(measured IS NULL, 0, 1)"))
    months = filter_common_months(
        outer_join_monthly_series(volumes, reported, ["measured", "n_locations"])
    )
    return months.select("plant_code", "month", "reported", "measured", "n_locations")


def outcome(
    threshold: float, measure: str = "measured", prefix: str = ""
) -> list[Column]:
    """Build the aggregate expressions ``n_months, r2, verdict, reason``.

    They apply to :func:`outer_join_monthly_series` output grouped by plant.
    """
    is_aligned = f"is_reported AND {measure} IS NOT NULL"
    has_null_reported = F.expr(f"any({is_aligned} AND reported IS NULL)")
    n_months = F.expr(f"count_if({is_aligned})")
    reason = (
        F.when(F.expr("NOT any(is_reported)"), "no_series")
        .when(F.expr(f"count({measure}) = 0"), "no_measured")
        .when(n_months == 0, "no_overlap")
        .when(has_null_reported, "null_reported")
    )
    r2 = F.when(~has_null_reported, r_squared("reported", measure))
    verdict = F.when(has_null_reported, PENDING).otherwise(
        classify_score(r2, threshold)
    )
    columns = {"n_months": n_months, "r2": r2, "verdict": verdict, "reason": reason}
    return [column.alias(prefix + name) for name, column in columns.items()]


def aggregate_metered_plants(
    months: DataFrame, *aggregates: Column, by: Sequence[str] = ("plant_code",)
) -> DataFrame:
    """Aggregate :func:`outer_join_monthly_series` output, keeping only plants with metered rows."""
    grouped = months.groupBy(*by).agg(
        *aggregates, F.expr("any(is_metered) AS is_metered")
    )
    return grouped.filter("is_metered").drop("is_metered")


def compute_plant_verdicts(
    volumes: DataFrame, reported: DataFrame, threshold: float, *extra_aggs: Column
) -> DataFrame:
    """Return ``plant_code, n_months, r2, verdict, reason`` for every plant in ``volumes``."""
    return aggregate_metered_plants(
        outer_join_monthly_series(volumes, reported), *outcome(threshold), *extra_aggs
    )


def _aggregate_with_location_ids(
    snapshot: DataFrame, reported: DataFrame, *aggregates: Column
) -> DataFrame:
    """Run :func:`aggregate_metered_plants` and add each plant's sorted ``location_ids``.

    Each snapshot row is emitted twice, once keyed by month and once by location, so the totals
    and the location list are computed in a single pass.
    """
    stack_expr = "stack(2, month, measured, NULL, NULL, NULL, location_id)"
    volumes = snapshot.selectExpr(
        "plant_code", f"{stack_expr} AS (month, measured, location_id)"
    )
    joined = outer_join_monthly_series(
        volumes, reported, keys=["plant_code", "month", "location_id"]
    )
    return aggregate_metered_plants(joined, F.expr(LOCATION_IDS_AGG), *aggregates)


def score_plants(
    snapshot: DataFrame, reported: DataFrame, threshold: float
) -> DataFrame:
    """Like :func:`compute_plant_verdicts`, with each plant's locations and a low-overlap flag."""
    loc_id = join_ids(F.col("location_ids")).alias("loc_id")
    return _aggregate_with_location_ids(snapshot, reported, *outcome(threshold)).select(
        "plant_code", loc_id, "n_months", low_overlap(), "r2", "verdict", "reason"
    )


def low_overlap() -> Column:
    """Flag scores based on very few months. The flag does not affect the verdict."""
    return F.expr(f"n_months <= {LOW_OVERLAP_MONTHS} AS low_overlap")


def with_idle_plants(volumes: DataFrame, plants: DataFrame) -> DataFrame:
    """Append a placeholder row for each plant so that plants with no flows also get a verdict."""
    return volumes.unionByName(plants.select("plant_code"), allowMissingColumns=True)


def join_verdicts_to_pairs(pairs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Join the plant-level verdict to each mapping row."""
    return skew_aware_join(pairs, verdicts, "plant_code").select(
        "location_id", *verdicts.columns
    )


def scored_months(aligned: DataFrame) -> DataFrame:
    """Return the aligned rows of scored plants, adding each plant's ``n_months`` and ``r2``.

    The input has one row per plant and month, so window partitions stay small.
    """
    plant_window = Window.partitionBy("plant_code")
    columns = {
        "n_months": F.count("*").over(plant_window),
        "n_values": F.count("reported").over(plant_window),
        "r2": r_squared("reported", "measured", plant_window),
    }
    return aligned.withColumns(columns).filter("n_values = n_months").drop("n_values")


def collect_location_ids(snapshot: DataFrame) -> DataFrame:
    """Collect each plant's distinct locations into a sorted ``location_ids`` array."""
    links = (
        snapshot.filter("plant_code IS NOT NULL")
        .select("plant_code", "location_id")
        .distinct()
    )
    return links.groupBy("plant_code").agg(F.expr(LOCATION_IDS_AGG))


def compute_plant_scores(aligned: DataFrame) -> DataFrame:
    """Return ``plant_code, n_months, r2``, with a null score if any reported value is missing."""
    is_complete = F.expr("count(reported) = count(*)")
    r2 = F.when(is_complete, r_squared("reported", "measured"))
    return aligned.groupBy("plant_code").agg(
        F.expr("count(*) AS n_months"), r2.alias("r2")
    )


def chart_points_agg() -> Column:
    """Build the aggregate that collects the months used in a plant's score as chart ``points``."""
    return F.expr("""collect_list(struct(month, reported, double(measured) AS measured))
           FILTER (WHERE reported IS NOT NULL AND measured IS NOT NULL) AS points""")


def build_comparison_series(
    snapshot: DataFrame, reported: DataFrame, threshold: float
) -> DataFrame:
    """Build chart rows for each scored plant: both series, with a shared title and caption."""
    title = F.format_string(
        CHART_TITLE, join_ids(F.col("location_ids"), ", "), "plant_code"
    )
    plants = _aggregate_with_location_ids(
        snapshot, reported, chart_points_agg(), *outcome(threshold)
    )
    return _build_chart_rows(plants, title, "plant_code")


def build_live_comparison_series(links: DataFrame, plants: DataFrame) -> DataFrame:
    """Build chart rows per link of a scored plant from its ``r2`` and :func:`chart_points_agg`."""
    title = F.format_string(LIVE_CHART_TITLE, "location_id", "plant_code")
    return _build_chart_rows(
        join_verdicts_to_pairs(links, plants), title, "location_id", "plant_code"
    )


def _build_chart_rows(charts: DataFrame, title: Column, *key_cols: str) -> DataFrame:
    caption = F.format_string(CHART_CAPTION, format_score(F.col("r2")))
    unpivot_expr = (
        "stack(2, 'reported', reported, 'measured', measured) AS (series_name, volume)"
    )
    return (
        with_columns_evaluated_once(
            charts.filter("r2 IS NOT NULL"), title=title, caption=caption
        )
        .selectExpr(*key_cols, "title", "caption", "inline(points)")
        .selectExpr(*key_cols, "month", unpivot_expr, "title", "caption")
    )
