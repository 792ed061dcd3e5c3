"""Ingestion jobs for plant-reported consumption."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterproof.operators import merges, series
from meterproof.plans.data import AuditData
from meterproof.sources.scratch import staged
from meterproof.sources.service import ReportingService, fetch_answers, fetch_report
from meterproof.sources.stored import Partitioning
from meterproof.sources.tables import SCHEMAS
from meterproof.sources.workspace import Workspace

POINTS_SCHEMA = "plant_code bigint, month date, reported double, pos int"
UNUSABLE_PAYLOADS_SCHEMA = f"{SCHEMAS['series_payloads']}, problem string"
UNUSABLE_RESPONSES_SCHEMA = f"{SCHEMAS['series_refetches']}, problem string"
YEAR_PARTITIONING = Partitioning("year", "year(month)")


def fetch_series(
    spark: SparkSession,
    data_dir: str,
    service: ReportingService,
    *,
    resume: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Fetch each mapped plant's series, store the responses, and return each request's status."""
    path = f"{Workspace(spark, out_dir).path}/series_payloads"
    return fetch_report(
        fetch_answers(AuditData(spark, data_dir).pairs, service, path, resume)
    )


def load_reported_series(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Store the monthly points from valid responses and quarantine the rest with a reason."""
    workspace = Workspace(spark, out_dir)
    points_table = workspace.table("reported", POINTS_SCHEMA)
    quarantine = workspace.table("unusable_payloads", UNUSABLE_PAYLOADS_SCHEMA)
    with staged(
        series.clear_parsed_bodies(AuditData(spark, data_dir).payloads)
    ) as parsed:
        quarantine.replace(series.unusable(parsed))
        points_table.replace(series.points(series.explode_reported_series(parsed)))
    return points_table.read()


def series_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plant's coordinates and reporting period, or why its response is unusable."""
    return series.extract_metadata(AuditData(spark, data_dir).payloads)


def merge_reported_revisions(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert refetched responses into the consumption table, keeping the latest value per month.

    Returns the table with each point's change type relative to the initial fetch.
    """
    data = AuditData(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    table = workspace.table(
        "revised_reported", series.REVISION_SCHEMA, YEAR_PARTITIONING
    )
    quarantine = workspace.table("unusable_answers", UNUSABLE_RESPONSES_SCHEMA)
    with staged(series.clear_parsed_bodies(data.all_answers)) as parsed:
        quarantine.replace(series.unusable(parsed))
        revisions = series.points(series.extract_revisions(parsed))
        if not table.exists():
            table.replace(revisions.filter("in_first"))
            revisions = revisions.filter("NOT in_first")
        n_tasks = series.estimate_revision_tasks(parsed)
        table.merge(revisions, partial(series.latest_revisions, n_tasks=n_tasks))
    change_type = merges.change_since("reported", "first_reported", "in_first").alias(
        "change"
    )
    return table.read().select(
        "plant_code", "month", "reported", "fetch_id", change_type
    )
