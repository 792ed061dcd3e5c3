"""Data quality and profiling jobs for the input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterproof.operators import daily, flows, mapping, quality, scoring, variants
from meterproof.plans.data import AuditData
from meterproof.settings import STANDARD, Settings
from meterproof.sources.tables import read_table
from meterproof.sources.workspace import Workspace


def flow_join_losses(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Summarize which flow rows reach the snapshot and why the rest are silently dropped."""
    data = AuditData(spark, data_dir, settings)
    join_status = quality.classify_role_join_status(
        data.table("location_roles"),
        data.table("locations"),
        data.table("flow_roles"),
        data.pairs,
    )
    return quality.summarize_join_losses(
        data.table("flows"), data.by_role(join_status), settings.window
    )


def mapping_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the mapping for duplicates, orphaned ids, shared meters and plant code problems."""
    tables = (
        read_table(spark, data_dir, n)
        for n in ("location_plants", "plants", "locations")
    )
    return mapping.find_integrity_problems(*tables)


def double_count_impact(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Measure how duplicate flow and mapping rows affect each plant's volume and verdict."""
    data = AuditData(spark, data_dir, settings)
    link_counts = data.pairs.groupBy("location_id", "plant_code").agg(
        F.count("*").alias("n_links")
    )
    lookup = data.meters.then(data.by_mapped_location(link_counts))
    return variants.double_count_impact(
        data.window_flows, lookup, data.reported, settings.threshold
    )


def flow_gaps(spark: SparkSession, data_dir: str, *, min_days: int = 7) -> DataFrame:
    """Find gaps in each meter's daily postings, which understate its monthly totals."""
    return daily.find_posting_gaps(read_table(spark, data_dir, "flows"), min_days)


def stuck_meters(
    spark: SparkSession, data_dir: str, *, min_days: int = 14
) -> DataFrame:
    """Find meters stuck at zero or a constant value, which lower a correct mapping's score."""
    return daily.find_stuck_runs(read_table(spark, data_dir, "flows"), min_days)


def flow_spikes(
    spark: SparkSession, data_dir: str, *, factor: float = 5.0
) -> DataFrame:
    """Detect daily spikes above a meter's recent baseline, e.g. from a mistyped nomination."""
    return daily.detect_spikes(read_table(spark, data_dir, "flows"), factor)


def month_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Compare measured and reported month coverage per known plant to explain low or no overlap."""
    data = AuditData(spark, data_dir, settings)
    volumes = data.volumes
    for table_name in ("plants", "series_payloads"):
        volumes = scoring.with_idle_plants(volumes, data.table(table_name))
    return quality.month_coverage(
        scoring.outer_join_monthly_series(volumes, data.reported), settings.window
    )


def volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nomination volume quantiles by pipe and year to set limits and spot unit changes."""
    data = AuditData(spark, data_dir)
    return quality.compute_volume_quantiles(data.table("flows"), data.sites("pipe_id"))


def active_location_counts(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Count distinct active meters per state by month, year and overall from stored sketches."""
    data = AuditData(spark, data_dir)
    sketch_table = Workspace(spark, out_dir).table(
        "activity_sketches", quality.SKETCH_SCHEMA
    )
    location_lookup = data.sites("location_id", "state")
    sketch_table.replace(
        quality.activity_sketches(data.table("flows"), location_lookup)
    )
    return quality.count_active_locations(sketch_table.read())


def posting_completeness(
    spark: SparkSession, data_dir: str, *, waits: Sequence[int] = (0, 7, 30, 90, 365)
) -> DataFrame:
    """Measure data completeness ``waits`` days after each month end, to decide when to audit."""
    return quality.posting_completeness(read_table(spark, data_dir, "flows"), waits)


def pipe_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare receipts and deliveries by pipe and month to detect missing or reversed meters."""
    data = AuditData(spark, data_dir)
    pipe_lookup = data.by_location(
        data.table("locations").select("location_id", "pipe_id")
    )
    return quality.pipe_balance(
        flows.role_months(data.table("flows")), data.meters.then(pipe_lookup)
    )
