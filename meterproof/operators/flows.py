"""Aggregate daily nominations into signed monthly volumes.

``flows`` is the only very large table, and it may be heavily skewed toward a hub meter. A role's
sign is the same for all its rows, so volumes are summed by role *before* they are signed or joined:
the scan is aggregated map-side, and the first shuffle carries one row per role and month.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterproof.functions.dates import day_bitmask, in_window, month_start
from meterproof.operators.skew import Lookup
from meterproof.settings import DateWindow

SNAPSHOT_KEY = ["month", "location_id", "plant_code"]


def apply_flow_sign(volume_expr: str) -> Column:
    """Sign a volume so that gas leaving the pipeline is positive. Null if any operand is null."""
    return F.expr(f"-sign * ({volume_expr})")


def within(flows: DataFrame, window: DateWindow) -> DataFrame:
    return flows.filter(in_window("gas_day", window))


def role_months(flows: DataFrame, extra_keys: Sequence[Column | str] = ()) -> DataFrame:
    """Aggregate unsigned totals by role, month and any extra keys.

    ``total`` is ``scheduled`` plus no-notice volume, excluding rows where either is null. ``days``
    is a bitmask of the days that have a row. Unused aggregates are pruned from the query plan.
    """
    return flows.groupBy(
        "location_role_id", month_start("gas_day").alias("month"), *extra_keys
    ).agg(
        F.expr("sum(scheduled) AS scheduled"),
        F.expr("sum(scheduled + no_notice) AS total"),
        F.expr("count(*) AS n_rows"),
        F.bit_or(day_bitmask("gas_day")).alias("days"),
    )


def location_months(totals: DataFrame, meters: Lookup) -> DataFrame:
    """Aggregate role totals to ``location_id, month, measured, n_days``, mapped or not."""
    return (
        meters.join_totals(totals)
        .groupBy("location_id", "month")
        .agg(F.sum(apply_flow_sign("total")).alias("measured"), _count_distinct_days())
    )


def snapshot(attributed: DataFrame) -> DataFrame:
    """Aggregate ``measured`` volume and source ``n_rows`` by month, location and plant code."""
    return attributed.groupBy(*SNAPSHOT_KEY).agg(
        F.sum(apply_flow_sign("total")).alias("measured"),
        F.expr("sum(n_rows) AS n_rows"),
    )


def snapshot_sort_order() -> list[Column | str]:
    return [F.asc_nulls_last("plant_code"), "location_id", "month"]


def aggregate_plant_months(attributed: DataFrame) -> DataFrame:
    """Aggregate scheduled and total volume, with row and day counts, by plant and month."""
    return (
        attributed.filter("plant_code IS NOT NULL")
        .groupBy("plant_code", "month")
        .agg(
            F.sum(apply_flow_sign("scheduled")).alias("scheduled_volume"),
            F.sum(apply_flow_sign("total")).alias("total_volume"),
            F.expr("sum(n_rows) AS n_rows"),
            _count_distinct_days(),
        )
    )


def build_signed_flows(flows: DataFrame, meter_plants: Lookup) -> DataFrame:
    """Return each flow row with its signed volumes, once per mapping row of its location."""
    return meter_plants.join_rows(flows).select(
        "gas_day",
        month_start("gas_day").alias("month"),
        "location_role_id",
        "location_id",
        "plant_code",
        apply_flow_sign("scheduled").alias("scheduled_volume"),
        apply_flow_sign("scheduled + no_notice").alias("total_volume"),
    )


def compute_control_totals(flows: DataFrame) -> DataFrame:
    """Compute monthly counts and unsigned sums for reconciling a copy of ``flows``."""
    return flows.groupBy(month_start("gas_day").alias("month")).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count(DISTINCT location_role_id) AS n_roles"),
        F.expr("sum(scheduled) AS scheduled"),
        F.expr("sum(no_notice) AS no_notice"),
    )


def _count_distinct_days() -> Column:
    return F.expr("bigint(bit_count(bit_or(days))) AS n_days")
