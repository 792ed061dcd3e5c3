"""Jobs that score the location-to-plant mapping."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from meterproof.operators import ledger, merges, scoring, snapshot_file, variants
from meterproof.operators.skew import skew_aware_join
from meterproof.plans.auditing import stages
from meterproof.plans.data import AuditData
from meterproof.plans.review.jobs import current_verdict_table
from meterproof.settings import STANDARD, Settings
from meterproof.sources.scratch import materialize
from meterproof.sources.service import ReportingService
from meterproof.sources.workspace import Workspace


def audit_end_to_end(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STANDARD,
    *,
    only: Iterable[str] = stages.STAGES,
    live: bool = False,
    charts: bool = True,
    service: ReportingService | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the full audit, or the stages listed in ``only``, and return the stored worklist.

    Writes the snapshot, the three logs, the results and the worklist. Rerunning on the same
    directory, after either an interrupted or a successful run, produces the same four outputs. If
    ``service`` is given, reports are fetched for the plants not yet audited. The ``live`` audit
    also writes chart data when ``charts`` is set.
    """
    workspace = Workspace(spark, out_dir)
    stages.run(
        AuditData(spark, data_dir, settings), workspace, only, live, service, charts
    )
    return workspace.worklist.read()


def reconcile_plants(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STANDARD,
    *,
    out_dir: str | None = None,
) -> DataFrame:
    """Score every plant that is not logged yet, and append each verdict to its log.

    An existing snapshot in ``out_dir`` is reused as is; one is built only if it is missing.
    """
    data = AuditData(spark, data_dir, settings)
    workspace = Workspace(spark, out_dir)
    _prepare_workspace(data, workspace)
    return stages.reconcile(data, workspace).drop("n_months", "low_overlap")


def reconcile_from_service(
    spark: SparkSession,
    data_dir: str,
    service: ReportingService,
    settings: Settings = STANDARD,
    *,
    out_dir: str | None = None,
) -> DataFrame:
    """Like :func:`reconcile_plants`, but fetch the unlogged plants' reports from a service.

    A plant whose request fails is logged as undefined. Pending plants are requested again on the
    next run.
    """
    data = AuditData(spark, data_dir, settings)
    workspace = Workspace(spark, out_dir)
    _prepare_workspace(data, workspace)
    stages.fetch(stages.get_plants_to_audit(workspace), service, workspace)
    return stages.reconcile_fetched(data, workspace).drop("n_months", "low_overlap")


def _prepare_workspace(data: AuditData, workspace: Workspace) -> None:
    if not workspace.snapshot.exists():
        stages.publish_snapshot(data, workspace)
    stages.initialize_logs(data, workspace)


def reconcile_pairs(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STANDARD,
    *,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the live audit on scheduled volume only, returning one verdict per mapping row.

    The live audit uses no snapshot and cannot resume.
    """
    data = AuditData(spark, data_dir, settings)
    workspace = Workspace(spark, out_dir)
    return stages.reconcile_live(data, workspace, charts=False)


def live_comparison_series(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STANDARD,
    *,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the live audit with charts enabled, and return the chart data for each link."""
    workspace = Workspace(spark, out_dir)
    stages.reconcile_live(AuditData(spark, data_dir, settings), workspace)
    return stages.live_charts(workspace).read()


def reconcile_snapshot_file(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STANDARD,
    *,
    csv_path: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Audit a delivered snapshot from ``csv_path`` or ``snapshot_lines``, without reading flows."""
    data = AuditData(spark, data_dir, settings)
    workspace = Workspace(spark, out_dir)
    parsed = snapshot_file.parse_snapshot_lines(data.snapshot_lines(csv_path))
    verdicts = stages.reconcile_snapshot(
        snapshot_file.get_valid_rows(parsed), data, workspace
    )
    return verdicts.drop("log_line")


def aligned_months(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Align each plant's reported and metered volumes by month. This is the input to scoring."""
    data = AuditData(spark, data_dir, settings)
    return scoring.align_monthly_series(data.snapshot, data.reported)


def score_plants(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Compute each plant's score and verdict, or the reason it has none. Writes no output."""
    return AuditData(spark, data_dir, settings).scores


def stride_scores(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Score plants with the legacy fixed-size row grouping, and show which verdicts change."""
    data = AuditData(spark, data_dir, settings)
    snapshot = data.measured_snapshot
    aligned = scoring.align_monthly_series(snapshot, data.reported)
    return variants.compute_stride_scores(snapshot, aligned, settings.threshold)


def comparison_series(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Return the comparison chart data for each scored plant."""
    data = AuditData(spark, data_dir, settings)
    return scoring.build_comparison_series(
        data.volumes, data.reported, settings.threshold
    )


def audit_backlog(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STANDARD,
    *,
    out_dir: str | None = None,
) -> DataFrame:
    """List which plants the next audit will score, skip or hide."""
    data = AuditData(spark, data_dir, settings).with_logs(out_dir)
    return ledger.compute_backlog(data.metered_links, data.table("ledger_lines"))


def run_counts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STANDARD,
    *,
    out_dir: str | None = None,
) -> DataFrame:
    """Return a single row of counts for what an audit run reads, skips and scores."""
    data = AuditData(spark, data_dir, settings).with_logs(out_dir)
    return ledger.compute_run_counts(
        data.pairs, data.verdicts, data.table("ledger_lines")
    )


def retry_unscored(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STANDARD,
    *,
    out_dir: str | None = None,
) -> DataFrame:
    """Rescore undefined and pending plants using refetched series, which regular audits never do.

    New verdicts other than pending are upserted into the stored table of current verdicts.
    """
    data = AuditData(spark, data_dir, settings).with_logs(out_dir)
    volumes = materialize(data.volumes)
    verdicts = scoring.compute_plant_verdicts(
        volumes, data.reported, settings.threshold
    )
    unscored = materialize(ledger.get_unscored_plants(verdicts, data.current_verdicts))

    def filter_to_unscored(df: DataFrame) -> DataFrame:
        return skew_aware_join(
            df, unscored.select("plant_code"), "plant_code", "left_semi"
        )

    retry_data = data.replacing(
        series_payloads=filter_to_unscored(data.table("series_payloads")),
        series_refetches=filter_to_unscored(data.table("series_refetches")),
    )
    new_scores = scoring.score_plants(
        filter_to_unscored(volumes), retry_data.revised, settings.threshold
    )
    retried = materialize(unscored.join(new_scores, "plant_code"))

    table = current_verdict_table(Workspace(spark, out_dir))
    if not table.exists():
        table.replace(data.current_verdicts)
    table.merge(
        ledger.to_current_verdicts(retried, settings.run_date),
        merges.replacing("plant_code"),
    )
    return retried.select(
        "plant_code", "old_verdict", "n_months", "r2", "verdict", "reason"
    )
