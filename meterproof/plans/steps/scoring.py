"""Steps that compute verdicts from the snapshot and the reported series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterproof.functions import text
from meterproof.operators import ledger, scoring, variants
from meterproof.plans.data import AuditData
from meterproof.settings import STANDARD, Settings


def distinct_plants(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Return the distinct plants in the snapshot."""
    links = AuditData(spark, data_dir, settings).metered_links
    return links.select("plant_code").dropna().distinct()


def skip_analyzed(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Return the snapshot plants not logged by a previous audit."""
    lines = AuditData(spark, data_dir).table("ledger_lines")
    return ledger.exclude_logged_plants(
        distinct_plants(spark, data_dir, settings), lines
    )


def location_sets(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Collect each snapshot plant's location ids in ascending order."""
    return scoring.collect_location_ids(
        AuditData(spark, data_dir, settings).metered_links
    )


def join_ids(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Concatenate each snapshot plant's location ids in the log format."""
    loc_id = text.join_ids(F.col("location_ids")).alias("loc_id")
    return location_sets(spark, data_dir, settings).select("plant_code", loc_id)


def drop_unmeasured(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Drop snapshot rows with no measured value, since they cannot contribute to a score."""
    return AuditData(spark, data_dir, settings).snapshot.dropna(subset="measured")


def collapse_locations(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Sum volumes across locations for each plant and month."""
    return scoring.sum_across_locations(AuditData(spark, data_dir, settings).volumes)


def collapse_by_stride(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Sum volumes across each plant's locations using the legacy fixed-size row groups."""
    data = AuditData(spark, data_dir, settings)
    snapshot = data.measured_snapshot
    return variants.aggregate_by_stride(
        snapshot, scoring.align_monthly_series(snapshot, data.reported)
    )


def align_series(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Return the aligned reported and measured values used to score each plant."""
    return AuditData(spark, data_dir, settings).aligned


def r2_by_plant(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Compute the raw r2 score for each plant that has aligned months."""
    return scoring.compute_plant_scores(AuditData(spark, data_dir, settings).aligned)


def classify_score(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Return each plant's score and its threshold-based verdict."""
    return AuditData(spark, data_dir, settings).verdicts.select(
        "plant_code", "r2", "verdict"
    )


def undefined_reason(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Return the plants that cannot be scored, with the reason."""
    verdicts = AuditData(spark, data_dir, settings).verdicts
    return verdicts.filter("reason IS NOT NULL").select(
        "plant_code", "verdict", "reason"
    )


def low_overlap_flag(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Flag plants whose score is based on very few overlapping months."""
    verdicts = AuditData(spark, data_dir, settings).verdicts
    return verdicts.select("plant_code", "n_months", scoring.low_overlap())


def format_score(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Return each plant's score as a number and as the string written to the logs."""
    r2_text = text.format_score(F.col("r2")).alias("r2_text")
    return AuditData(spark, data_dir, settings).verdicts.select(
        "plant_code", "r2", r2_text
    )


def stamp_run_date(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Return the verdicts that a run would log, with its run date."""
    dated_verdicts = ledger.to_current_verdicts(
        AuditData(spark, data_dir, settings).verdicts, settings.run_date
    )
    return dated_verdicts.select("plant_code", "verdict", "date_attr")


def pair_fanout(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Join each mapping row to its live plant-level verdict, without logging it."""
    data = AuditData(spark, data_dir, settings)
    return scoring.join_verdicts_to_pairs(data.pairs, data.live_verdicts())
