"""Steps that transform raw nominations into the published snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterproof.functions import dates
from meterproof.operators import flows, mapping, volumes
from meterproof.operators.skew import add_global_row_number
from meterproof.plans.data import AuditData
from meterproof.plans.metering.jobs import build_snapshot
from meterproof.settings import STANDARD, Settings


def date_window(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Filter nominations to gas days within the audit window."""
    return AuditData(spark, data_dir, settings).window_flows


def month_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each nomination's gas day to the start of its month."""
    month = dates.month_start("gas_day").alias("month")
    return (
        AuditData(spark, data_dir)
        .table("flows")
        .select("location_role_id", "gas_day", month)
    )


def signed_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign known meters' volumes from the site's perspective, with and without no-notice gas."""
    data = AuditData(spark, data_dir)
    return data.meters.join_rows(data.table("flows")).select(
        "location_role_id",
        "gas_day",
        flows.apply_flow_sign("scheduled").alias("scheduled_volume"),
        flows.apply_flow_sign("scheduled + no_notice").alias("total_volume"),
    )


def flow_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each nomination to its location, sign and plant, once per matching mapping row."""
    data = AuditData(spark, data_dir)
    nominations = data.table("flows").drop("posted_at")
    joined = data.meter_plants.join_rows(nominations)
    return joined.select(*nominations.columns, "location_id", "sign", "plant_code")


def sort_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the mapping by location and add row numbers."""
    return add_global_row_number(
        AuditData(spark, data_dir).pairs, mapping.pair_sort_order()
    ).orderBy("pos")


def monthly_by_location(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Return the snapshot rows without publishing them."""
    return AuditData(spark, data_dir, settings).snapshot


def sort_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Number the snapshot rows in the sort order of the published file."""
    return add_global_row_number(
        AuditData(spark, data_dir, settings).snapshot, flows.snapshot_sort_order()
    )


def snapshot_sink(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STANDARD,
    *,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the snapshot and return monthly control totals for the written file."""
    snapshot = build_snapshot(spark, data_dir, settings, out_dir=out_dir)
    return snapshot.groupBy("month").agg(
        F.count("*").alias("n_rows"), F.sum("measured").alias("measured")
    )


def plant_filter(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STANDARD,
    *,
    plant_code: int | None = None,
) -> DataFrame:
    """Return the snapshot rows for one plant, defaulting to the busiest."""
    data = AuditData(spark, data_dir, settings)
    if plant_code is None:
        plant_code = volumes.find_busiest_plant(data.window_flows, data.meter_plants)
    plant_lookup = data.meter_plants.narrowed(F.col("plant_code") == F.lit(plant_code))
    monthly_totals = flows.role_months(plant_lookup.matching(data.window_flows))
    return flows.snapshot(plant_lookup.join_totals(monthly_totals)).drop("n_rows")


def parse_iso_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the leading date of each line in an external snapshot, or null if it has none."""
    month = dates.parse_leading_date(F.trim("csv_line")).alias("month")
    return AuditData(spark, data_dir).snapshot_lines().select("line_id", month)
