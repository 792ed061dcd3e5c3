"""Data quality metrics for nominations: join losses, coverage, volumes, activity and delays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterproof.functions.dates import in_window, window_month_index, month_start
from meterproof.operators.flows import role_months
from meterproof.operators.skew import Lookup
from meterproof.settings import DateWindow

QUANTILE_ACCURACY = 4_000
SKETCH_SIZE_LOG2 = 14
SKETCH_SCHEMA = "state string, month date, n_rows bigint, locations binary"


def classify_role_join_status(
    location_roles: DataFrame,
    locations: DataFrame,
    flow_roles: DataFrame,
    pairs: DataFrame,
) -> DataFrame:
    """Return ``location_role_id, standing``: the first failed lookup, or ``counted`` if none."""
    known_locations = locations.selectExpr("location_id", "true AS has_location")
    signs = flow_roles.selectExpr("role_id", "sign", "true AS has_role")
    mapped_locations = pairs.selectExpr("location_id", "true AS has_plant").distinct()
    join_status = """CASE WHEN has_location IS NULL THEN 'unknown_location'
                       WHEN has_role IS NULL THEN 'unknown_role'
                       WHEN has_plant IS NULL THEN 'unmapped'
                       WHEN sign IS NULL THEN 'null_volume'
                       ELSE 'counted' END AS standing"""
    return (
        location_roles.join(signs, "role_id", "left")
        .join(known_locations, "location_id", "left")
        .join(mapped_locations, "location_id", "left")
        .selectExpr("location_role_id", join_status)
    )


def summarize_join_losses(
    flows: DataFrame, join_statuses: Lookup, window: DateWindow
) -> DataFrame:
    """Aggregate flows by month and ``fate``, counting each row exactly once.

    ``fate`` is either ``counted`` or the reason the row is excluded from the snapshot.
    """
    flags = [
        in_window("gas_day", window).alias("in_window"),
        F.expr("scheduled IS NULL OR no_notice IS NULL AS lacks_volume"),
    ]
    outcome = F.expr("""CASE WHEN month IS NULL THEN 'no_day'
                WHEN NOT in_window THEN 'outside_window'
                WHEN standing IS NULL THEN 'unknown_location_role'
                WHEN standing = 'counted' AND lacks_volume THEN 'null_volume'
                ELSE standing END AS fate""")
    return (
        join_statuses.join_totals(role_months(flows, flags), "left")
        .groupBy("month", outcome)
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("coalesce(sum(scheduled), 0) AS scheduled"),
        )
    )


def month_coverage(months: DataFrame, window: DateWindow) -> DataFrame:
    """Count each plant's months in the window with measured data, reported data, both or neither.

    Expects the output of ``scoring.outer_join_monthly_series``.
    """
    n_months = window.n_months
    has_both = "measured IS NOT NULL AND reported IS NOT NULL"
    in_range = f"slot BETWEEN 0 AND {n_months - 1}"
    only_reported = f"measured IS NULL AND reported IS NOT NULL AND {in_range}"
    counts = (
        months.withColumn("slot", window_month_index("month", window))
        .groupBy("plant_code")
        .agg(
            F.expr(f"count_if({has_both}) AS n_both"),
            F.expr(
                "count_if(measured IS NOT NULL AND reported IS NULL) AS n_measured_only"
            ),
            F.expr(f"count_if({only_reported}) AS n_reported_only"),
            F.expr(f"min(month) FILTER (WHERE {has_both}) AS first_both"),
            F.expr(f"max(month) FILTER (WHERE {has_both}) AS last_both"),
            F.expr(
                f"sort_array(collect_list(slot) FILTER (WHERE {has_both})) AS slots"
            ),
        )
    )
    gaps = f"zip_with(array(-1) || slots, slots || array({n_months}), (a, b) -> b - a - 1L)"
    return counts.selectExpr(
        "plant_code",
        "n_both",
        "n_measured_only",
        "n_reported_only",
        f"{n_months} - n_both - n_measured_only - n_reported_only AS n_neither",
        "first_both",
        "last_both",
        f"array_max({gaps}) AS longest_gap",
    )


def compute_volume_quantiles(flows: DataFrame, pipes: Lookup) -> DataFrame:
    """Approximate the p50, p90 and p99 of nominations by pipeline and year in bounded memory."""
    volumes = flows.filter("gas_day IS NOT NULL AND scheduled IS NOT NULL").selectExpr(
        "location_role_id", "year(gas_day) AS gas_year", "scheduled"
    )
    quantiles = F.percentile_approx("scheduled", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        pipes.join_rows(volumes, "left")
        .groupBy("pipe_id", "gas_year")
        .agg(F.expr("count(*) AS n_rows"), quantiles.alias("q"))
        .selectExpr(
            "pipe_id", "gas_year", "n_rows", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )


def activity_sketches(flows: DataFrame, sites: Lookup) -> DataFrame:
    """Count non-zero flows and build a theta sketch of their locations, by state and month.

    A theta sketch retains the smallest hashes it has seen, up to a fixed size. It is exact below
    that size and is unaffected by duplicates or row order.
    """
    totals = role_months(flows.filter("gas_day IS NOT NULL AND scheduled <> 0"))
    sketch = F.theta_sketch_agg("location_id", SKETCH_SIZE_LOG2).alias("locations")
    return (
        sites.join_totals(totals)
        .groupBy("state", "month")
        .agg(F.expr("sum(n_rows) AS n_rows"), sketch)
    )


def count_active_locations(sketches: DataFrame) -> DataFrame:
    """Estimate active locations per state by month, by year and overall by merging sketches."""
    periods = sketches.selectExpr(
        "*",
        "stack(3, 'month', month, 'year', trunc(month, 'year'), 'all', NULL) "
        "AS (grain, period_start)",
    )
    estimate = F.theta_sketch_estimate(F.theta_union_agg("locations", SKETCH_SIZE_LOG2))
    return periods.groupBy("grain", "state", "period_start").agg(
        F.expr("sum(n_rows) AS n_rows"), estimate.alias("n_locations")
    )


def late_postings(flows: DataFrame, pipes: Lookup, grace_days: int = 2) -> DataFrame:
    """Compute total rows, late rows and maximum delay by pipeline and posting week."""
    delay = "datediff(date(posted_at), gas_day)"
    totals = (
        flows.filter("gas_day IS NOT NULL")
        .groupBy(
            "location_role_id", F.expr("trunc(date(posted_at), 'week') AS week_start")
        )
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(f"count_if({delay} > {grace_days}) AS n_late"),
            F.expr(f"max({delay}) AS max_delay"),
        )
    )
    return (
        pipes.join_totals(totals, "left")
        .groupBy("pipe_id", "week_start")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(n_late) AS n_late"),
            F.expr("max(max_delay) AS max_delay"),
        )
    )


def posting_completeness(flows: DataFrame, wait_days: Sequence[int]) -> DataFrame:
    """Compute the share of rows and volume posted within each of ``wait_days`` after month end."""
    delays = (
        flows.filter("gas_day IS NOT NULL")
        .groupBy(
            month_start("gas_day").alias("month"),
            F.expr(
                "greatest(datediff(date(posted_at), last_day(gas_day)), 0) AS delay"
            ),
        )
        .agg(F.expr("count(*) AS n_rows"), F.expr("sum(abs(scheduled)) AS volume"))
    )
    return (
        delays.withColumn("days_waited", F.explode(F.lit(sorted(set(wait_days)))))
        .groupBy("month", "days_waited")
        .agg(
            F.expr(
                "sum(if(delay <= days_waited, n_rows, 0)) / sum(n_rows) AS row_share"
            ),
            F.expr(
                "try_divide(sum(if(delay <= days_waited, nvl(volume, 0), 0)), sum(volume)) "
                "AS volume_share"
            ),
        )
    )


def pipe_balance(totals: DataFrame, pipes: Lookup) -> DataFrame:
    """Compute receipts, deliveries and imbalance by pipeline and month from role totals."""
    return (
        pipes.join_totals(totals)
        .groupBy("pipe_id", "month")
        .agg(
            F.expr("nvl(sum(total) FILTER (WHERE sign > 0), 0) AS received"),
            F.expr("nvl(sum(total) FILTER (WHERE sign < 0), 0) AS delivered"),
            F.expr("nvl(sum(total) FILTER (WHERE sign IS NULL), 0) AS undirected"),
        )
        .withColumn("imbalance", F.expr("received - delivered"))
    )
