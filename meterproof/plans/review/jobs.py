"""Jobs that process verdict logs and support analyst review.

They read the historical log lines, followed by any lines that audits have logged in ``out_dir``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from meterproof.operators import ledger, mapping, worklist
from meterproof.plans.auditing import stages
from meterproof.plans.data import AuditData
from meterproof.settings import STANDARD, Settings
from meterproof.sources.logs import read_log_files
from meterproof.sources.reports import WORKLIST_LAYOUT, read_external_results
from meterproof.sources.stored import PLANT_PARTITIONING, Partitioning, StoredTable
from meterproof.sources.workspace import Workspace

LEDGER_SCHEMA = (
    "line_id bigint, verdict string, plant_code bigint, location_ids array<bigint>, r2 double, "
    "run_date date"
)
CURRENT_VERDICTS_SCHEMA = (
    "plant_code bigint, line_id bigint, date_attr date, loc_id string, r2_text string, "
    "verdict string, n_lines bigint, conflicting boolean"
)
REVIEWED_MAPPING_SCHEMA = "location_id bigint, plant_id bigint, plant_code bigint, check_id bigint, finding string"


def consolidate_ledger(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STANDARD,
    *,
    log_files: Mapping[str, str] | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Merge the three verdict logs into the results CSV, labelling each score good, bad or N/A.

    If ``log_files`` (log name to path) is given, those files are read instead.
    """
    if log_files:
        lines = read_log_files(spark, log_files)
    else:
        lines = AuditData(spark, data_dir).with_logs(out_dir).table("ledger_lines")
    return stages.consolidate(lines, settings.threshold, Workspace(spark, out_dir))


def review_worklist(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STANDARD,
    *,
    consolidate: bool = True,
    csv_path: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Enrich the results CSV with analyst and location details and publish it as the worklist.

    If ``consolidate`` is false, the existing results file in ``out_dir`` is used as is. If
    ``csv_path`` is given, that external file is used and its malformed records are stored as
    ``rejected_results``. Neither file has a ``line_id``, so that column is null in both cases.
    """
    data = AuditData(spark, data_dir, settings)
    workspace = Workspace(spark, out_dir)
    from_logs = consolidate and not csv_path
    if from_logs:
        data = data.with_logs(out_dir)
        stages.consolidate(data.table("ledger_lines"), settings.threshold, workspace)
    if csv_path:
        results, rejected = read_external_results(spark, csv_path)
        workspace.publish("rejected_results", rejected)
    else:
        results = workspace.results.read_required()
    workspace.worklist.replace(worklist.worklist(results, data.owners))
    if from_logs:
        return data.worklist.select("line_id", *WORKLIST_LAYOUT.columns)
    return workspace.worklist.read().selectExpr("bigint(NULL) AS line_id", "*")


def resume_worklist(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STANDARD,
    *,
    out_dir: str | None = None,
) -> DataFrame:
    """Append and return the results not yet in ``review_checks`` or the stored worklist."""
    data = AuditData(spark, data_dir, settings).with_logs(out_dir)
    results = data.results
    if data.has_table("review_checks"):
        results = worklist.exclude_assigned_results(
            results, data.table("review_checks")
        )
    appended = stages.append_to_worklist(results, data, Workspace(spark, out_dir))
    return appended.select("line_id", *WORKLIST_LAYOUT.columns)


def import_ledger(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load the text logs into a typed table partitioned by verdict and quarantine invalid lines."""
    lines = AuditData(spark, data_dir).with_logs(out_dir).table("ledger_lines")
    ledger_rows = ledger.to_ledger_rows(lines)
    workspace = Workspace(spark, out_dir)
    table = workspace.table("ledger", LEDGER_SCHEMA, Partitioning("verdict"))
    table.replace(ledger_rows.filter("is_valid"))
    quarantine = workspace.table("invalid_lines", stages.INVALID_LINES_SCHEMA)
    quarantine.replace(ledger.invalid_lines(lines))
    return ledger_rows


def current_verdict_table(workspace: Workspace) -> StoredTable:
    return workspace.table(
        "current_verdicts", CURRENT_VERDICTS_SCHEMA, PLANT_PARTITIONING
    )


def current_verdicts(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Compact the logs into a table of each plant's latest verdict, flagging conflicts."""
    table = current_verdict_table(Workspace(spark, out_dir))
    table.replace(AuditData(spark, data_dir).with_logs(out_dir).current_verdicts)
    return table.read()


def verdict_drift(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STANDARD,
    *,
    out_dir: str | None = None,
) -> DataFrame:
    """Compare logged verdicts with recomputed ones, including added and removed plants."""
    data = AuditData(spark, data_dir, settings).with_logs(out_dir)
    return ledger.compute_verdict_drift(data.current_verdicts, data.verdicts)


def mapping_drift(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Find the locations added to or removed from each plant since its verdict was logged."""
    data = AuditData(spark, data_dir).with_logs(out_dir)
    return mapping.find_link_changes(data.pairs, data.current_verdicts)


def location_owners(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Return the analyst and location details for every location with an assigned analyst."""
    return AuditData(spark, data_dir, settings).owners


def analyst_workload(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STANDARD,
    *,
    out_dir: str | None = None,
) -> DataFrame:
    """Summarize the review workload by analyst and pipe, with subtotals, to help balance it."""
    return worklist.summarize_workload(
        AuditData(spark, data_dir, settings).with_logs(out_dir).worklist
    )


def spot_check_sample(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STANDARD,
    *,
    one_in: int = 10,
    out_dir: str | None = None,
) -> DataFrame:
    """Sample the worklist, stratified by analyst and status, for a second review."""
    rows = AuditData(spark, data_dir, settings).with_logs(out_dir).worklist
    rows = rows.select("line_id", "plant_code", "analyst", "status")
    return worklist.stratified_sample(
        rows, ["analyst", "status"], "line_id", one_in, settings.seed
    )


def apply_review_findings(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert analyst findings into a stored copy of the mapping, soft-deleting rejected links."""
    workspace = Workspace(spark, out_dir)
    link_partitioning = Partitioning.by_hash("location_id, plant_id")
    table = workspace.table(
        "reviewed_mapping", REVIEWED_MAPPING_SCHEMA, link_partitioning
    )
    table.merge(AuditData(spark, data_dir).findings, mapping.latest_findings)
    return table.read()
