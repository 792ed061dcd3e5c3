"""Publish the three reports to one directory, first for a partial window and then in full."""

from contextlib import nullcontext
from dataclasses import replace
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterproof.functions.dates import in_window_months
from meterproof.plans.auditing.jobs import reconcile_plants
from meterproof.plans.data import AuditData
from meterproof.plans.metering.jobs import build_snapshot
from meterproof.plans.review.jobs import consolidate_ledger, review_worklist
from meterproof.settings import STANDARD, DateWindow, Settings
from meterproof.sources.scratch import staged
from meterproof.sources.workspace import Workspace

INTERIM_END = date(2016, 12, 31)


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STANDARD,
    *,
    interim_end: date | None = INTERIM_END,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish snapshot, results and worklist at their fixed paths; return control totals by plant.

    Interim reports are published first, using only flows up to ``interim_end`` and verdicts from
    previous audits. The audit then runs, and the final reports supersede them. If ``interim_end``
    is a month end within the window, the interim snapshot is a subset of the final one, so the
    flows are aggregated only once.
    """
    data = AuditData(spark, data_dir, settings)
    workspace = Workspace(spark, out_dir)
    runs = [(settings, [reconcile_plants, consolidate_ledger])]
    if interim_end:
        interim_settings = replace(
            settings, window=DateWindow(settings.window.start, interim_end)
        )
        runs.insert(0, (interim_settings, [consolidate_ledger]))
    reuse_snapshot = interim_end and _is_month_end_cutoff(settings.window, interim_end)
    with staged(data.snapshot) if reuse_snapshot else nullcontext() as full_snapshot:
        for run_settings, jobs in runs:
            rows = (
                full_snapshot.filter(in_window_months("month", run_settings.window))
                if reuse_snapshot
                else None
            )
            build_snapshot(
                spark, data_dir, run_settings, rows=rows, out_dir=workspace.path
            )
            for job in jobs:
                job(spark, data_dir, run_settings, out_dir=workspace.path)
            review_worklist(
                spark, data_dir, run_settings, consolidate=False, out_dir=workspace.path
            )
    return compute_control_totals(workspace)


def _is_month_end_cutoff(window: DateWindow, cutoff: date) -> bool:
    return cutoff < window.end and (cutoff + timedelta(1)).day == 1


def compute_control_totals(workspace: Workspace) -> DataFrame:
    """Return each plant's row count in every published report and its total snapshot volume."""
    reports = [
        workspace.snapshot.read().selectExpr(
            "plant_code", "'snapshot' AS report", "measured"
        ),
        workspace.results.read().selectExpr("plant_code", "'results'", "NULL"),
        workspace.worklist.read().selectExpr("plant_code", "'worklist'", "NULL"),
    ]
    by_plant = reduce(DataFrame.union, reports).groupBy("plant_code")
    return by_plant.agg(
        F.expr("count_if(report = 'snapshot') AS n_snapshot"),
        F.expr("sum(measured) AS measured"),
        F.expr("count_if(report = 'results') AS n_results"),
        F.expr("count_if(report = 'worklist') AS n_worklist"),
    )
