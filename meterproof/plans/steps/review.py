"""Steps that transform log lines into the published worklist."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterproof.functions import text
from meterproof.operators import ledger, worklist
from meterproof.plans.data import AuditData
from meterproof.settings import STANDARD, Settings
from meterproof.sources.reports import RESULTS_LAYOUT
from meterproof.sources.workspace import Workspace


def ledger_sink(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the historical lines to the three text logs and return the resulting line counts."""
    return ledger.count_log_lines(ledger_union(spark, data_dir, out_dir=out_dir))


def ledger_union(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Seed the three text logs with historical lines and return their union, keeping duplicates."""
    logs = Workspace(spark, out_dir).logs
    logs.start_from(AuditData(spark, data_dir).table("ledger_lines"))
    return logs.read()


def labelled_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the four fields of each log line as strings."""
    lines = AuditData(spark, data_dir).table("ledger_lines")
    return ledger.split_log_fields(lines).select("line_id", *ledger.LOG_FIELDS)


def numeric_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each log line's plant code and score to numbers, or null if they cannot be parsed."""
    return labelled_field(spark, data_dir).select(
        "line_id",
        text.parse_id(F.col("plant_text")).alias("plant_code"),
        text.parse_number(F.col("r2_text")).alias("r2"),
    )


def ledger_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each log line into its fields and a validity flag."""
    return ledger.parse_log_lines(
        AuditData(spark, data_dir).table("ledger_lines")
    ).drop("log_line")


def ledger_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plants that count as already logged."""
    return ledger.get_logged_plants(AuditData(spark, data_dir).table("ledger_lines"))


def format_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite each valid log line in the canonical format."""
    valid_df = ledger.to_ledger_rows(
        AuditData(spark, data_dir).table("ledger_lines")
    ).filter("is_valid")
    loc_id = text.join_ids(valid_df["location_ids"])
    line = text.format_log_line(
        loc_id, valid_df["plant_code"], valid_df["r2"], valid_df["run_date"]
    )
    return valid_df.select("line_id", line.alias("log_line"))


def label_status(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Return each logged score with its status label."""
    return AuditData(spark, data_dir, settings).results.select(
        "line_id", "r2_text", "status"
    )


def project_rename(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Rename and reorder the result columns to match the published file."""
    return RESULTS_LAYOUT.titled(AuditData(spark, data_dir, settings).results)


def csv_scan(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STANDARD,
    *,
    out_dir: str | None = None
) -> DataFrame:
    """Read the results file in ``out_dir`` as the worklist does, writing it first if missing."""
    results = Workspace(spark, out_dir).results
    if not results.exists():
        results.replace(AuditData(spark, data_dir, settings).results)
    return results.read()


def first_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each result's first location id, which determines its assigned analyst."""
    first_location_id = text.first_id(F.col("loc_id")).alias("location_id")
    return AuditData(spark, data_dir).results.select(
        "line_id", "loc_id", first_location_id
    )


def skip_assigned(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Return the results not yet assigned to an analyst."""
    data = AuditData(spark, data_dir, settings)
    return worklist.exclude_assigned_results(data.results, data.table("review_checks"))


def allow_list_filter(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Return the allow-listed analysts in the pipe attributes of each result's first location."""
    data = AuditData(spark, data_dir, settings)
    first_locations = data.table("locations").join(
        first_id(spark, data_dir), "location_id", "left_semi"
    )
    attributes = worklist.filter_analyst_attributes(
        data.table("pipe_attributes"), settings.analysts
    )
    pipe_analysts = attributes.selectExpr("pipe_id", "attr_value AS analyst").distinct()
    return first_locations.join(pipe_analysts, "pipe_id").select(
        "location_id", "pipe_id", "analyst"
    )


def first_owner(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Return the single analyst responsible for each location."""
    return AuditData(spark, data_dir, settings).owners.select("location_id", "analyst")


def assign_owners(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Join each result to the details of its first location, leaving nulls where unmatched."""
    data = AuditData(spark, data_dir, settings)
    assigned = worklist.join_owner_details(data.results, data.owners)
    return assigned.select("line_id", "plant_code", *worklist.DETAIL_COLUMNS)


def fallback_fill(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Cast each result's details to strings and fill missing values with a placeholder."""
    return worklist.fill_missing_details(assign_owners(spark, data_dir, settings))


def scrub_commas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location name with commas replaced, as it appears in the worklist."""
    name = text.replace_commas(F.col("location_name")).alias("location_name")
    return AuditData(spark, data_dir).table("locations").select("location_id", name)


def report_sink(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STANDARD,
    *,
    out_dir: str | None = None
) -> DataFrame:
    """Publish the worklist and return the contents of the written file."""
    report = Workspace(spark, out_dir).worklist
    report.replace(AuditData(spark, data_dir, settings).worklist)
    return report.read()
