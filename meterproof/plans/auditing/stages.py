"""The stages of the audit pipeline.

Each stage reads the previous stage's stored output and is idempotent. Live mode is the exception:
it cannot resume, so every run logs all mapping rows again.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from meterproof.operators import flows, ledger, scoring, series, variants, worklist
from meterproof.plans.data import AuditData
from meterproof.settings import DateWindow
from meterproof.sources.scratch import materialize
from meterproof.sources.service import ANSWER_SCHEMA, ReportingService, fetch_answers
from meterproof.sources.stored import StoredTable
from meterproof.sources.workspace import Workspace

METERING_TABLES = [
    "flows",
    "location_roles",
    "locations",
    "flow_roles",
    "location_plants",
    "plants",
]
STAGE_INPUTS = {
    "snapshot": METERING_TABLES,
    "fetch": [],
    "reconcile": ["series_payloads"],
    "consolidate": [],
    "worklist": ["locations", "pipe_attributes"],
}
STAGES = tuple(STAGE_INPUTS)
INVALID_LINES_SCHEMA = "line_id bigint, log_name string, log_line string"
LIVE_CHARTS_SCHEMA = (
    "location_id bigint, plant_code bigint, month date, series_name string, volume double, "
    "title string, caption string"
)


def run(
    data: AuditData,
    workspace: Workspace,
    stages: Iterable[str] = STAGES,
    live: bool = False,
    service: ReportingService | None = None,
    charts: bool = True,
) -> None:
    """Validate the inputs of the selected stages, then run those stages in pipeline order.

    With ``live``, the reconcile stage is :func:`reconcile_live`, and no snapshot is built. With a
    ``service``, reports come from the fetch stage; otherwise that stage is a no-op.
    """
    selected = set(stages)
    if unknown := selected - set(STAGES):
        raise ValueError(f"no stage is called {sorted(unknown)}; choose from {STAGES}")
    required_tables = {name for stage in selected for name in STAGE_INPUTS[stage]}
    if live and selected & {"fetch", "reconcile"}:
        required_tables.update(METERING_TABLES)
    if service:
        required_tables.discard("series_payloads")
    if data.has_table("ledger_lines"):
        required_tables.add("ledger_lines")
    data.check(sorted(required_tables))

    if "snapshot" in selected and not live:
        publish_snapshot(data, workspace)
    if selected & {"fetch", "reconcile", "consolidate"}:
        initialize_logs(data, workspace)
    if "fetch" in selected and service:
        fetch(
            data.pairs if live else get_plants_to_audit(workspace), service, workspace
        )
    if "reconcile" in selected and live:
        reconcile_live(
            with_fetched_responses(data, workspace) if service else data,
            workspace,
            charts,
        )
    elif "reconcile" in selected:
        (reconcile_fetched if service else reconcile)(data, workspace)
    if "consolidate" in selected:
        consolidate(workspace.logs.read(), data.settings.threshold, workspace)
    if "worklist" in selected:
        append_to_worklist(workspace.results.read_required(), data, workspace)


def publish_snapshot(
    data: AuditData, workspace: Workspace, rows: DataFrame | None = None
) -> None:
    """Overwrite the snapshot CSV. Rows are globally sorted when files are read in name order.

    Pass precomputed snapshot ``rows`` to avoid scanning the flows.
    """
    sorted_snapshot = (data.snapshot if rows is None else rows).orderBy(
        *flows.snapshot_sort_order()
    )
    workspace.snapshot.replace(sorted_snapshot, note=str(data.settings.window))


def _read_snapshot_window(workspace: Workspace) -> DateWindow | None:
    return DateWindow.parse(note) if (note := workspace.snapshot.note()) else None


def initialize_logs(data: AuditData, workspace: Workspace) -> None:
    """Seed the workspace logs with those of previous audits, if the input has any."""
    if data.has_table("ledger_lines"):
        workspace.logs.start_from(data.table("ledger_lines"))


def get_plants_to_audit(workspace: Workspace) -> DataFrame:
    """Return the plant codes in the stored snapshot that are not yet in the stored logs."""
    plants = workspace.snapshot.read_required().select("plant_code").distinct()
    unlogged = ledger.exclude_logged_plants(plants, workspace.logs.read())
    return ledger.exclude_written_plants(unlogged, workspace.logs.appended())


def fetch(plants: DataFrame, service: ReportingService, workspace: Workspace) -> None:
    """Fetch reports for the given plants, overwriting the previously stored responses."""
    fetch_answers(plants, service, _responses_table(workspace).path)


def with_fetched_responses(data: AuditData, workspace: Workspace) -> AuditData:
    """Return a copy of ``data`` that uses the fetch stage's responses as ``series_payloads``."""
    if not (responses := _responses_table(workspace)).exists():
        raise FileNotFoundError(f"nothing has been fetched into {workspace.path} yet")
    return data.replacing(series_payloads=responses.read())


def _responses_table(workspace: Workspace) -> StoredTable:
    return workspace.table("answers", ANSWER_SCHEMA)


def _score_unlogged_plants(
    snapshot: DataFrame,
    data: AuditData,
    workspace: Workspace,
    window: DateWindow | None,
) -> DataFrame:
    """Score the plants that are not yet in the stored logs, and add a ``log_line`` column."""
    log_lines = workspace.logs.read()
    settings = data.settings
    snapshot = ledger.exclude_logged_plants(snapshot, log_lines)
    payloads = ledger.exclude_logged_plants(data.table("series_payloads"), log_lines)
    reported = series.explode_reported_series(
        series.parse_payloads(payloads), window=window
    )
    scores = scoring.score_plants(snapshot, reported, settings.threshold)
    if settings.collapse == "stride":
        scores = variants.rescore_by_stride(
            scores, snapshot, reported, settings.threshold
        )
    return ledger.with_log_line(scores, settings.run_date)


def reconcile_snapshot(
    snapshot: DataFrame,
    data: AuditData,
    workspace: Workspace,
    window: DateWindow | None = None,
) -> DataFrame:
    """Score and log the plants of a snapshot that are not logged yet, and return their verdicts.

    If the snapshot's ``window`` is known, reported months outside it are filtered out early.

    A plant code that the log format cannot represent, such as a negative one, never counts as
    logged. The anti-join against existing lines prevents duplicates for such plants on restart.
    """
    verdicts = materialize(_score_unlogged_plants(snapshot, data, workspace, window))
    log_lines = ledger.select_log_lines(verdicts)
    workspace.logs.append(
        log_lines.join(workspace.logs.read(), log_lines.columns, "left_anti")
    )
    return verdicts


def reconcile(data: AuditData, workspace: Workspace) -> DataFrame:
    """Run :func:`reconcile_snapshot` on the stored snapshot."""
    snapshot = workspace.snapshot.read_required()
    return reconcile_snapshot(
        snapshot, data, workspace, _read_snapshot_window(workspace)
    )


def reconcile_fetched(data: AuditData, workspace: Workspace) -> DataFrame:
    """Like :func:`reconcile`, but only for requested plants, adding a ``fetched`` success flag."""
    data = with_fetched_responses(data, workspace)
    requested = data.table("series_payloads").selectExpr(
        "plant_code", "fetch_error IS NULL AS fetched"
    )
    snapshot = workspace.snapshot.read_required().join(
        requested, "plant_code", "left_semi"
    )
    verdicts = reconcile_snapshot(
        snapshot, data, workspace, _read_snapshot_window(workspace)
    )
    return requested.join(verdicts, "plant_code")


def reconcile_live(
    data: AuditData, workspace: Workspace, charts: bool = True
) -> DataFrame:
    """Score every mapped plant from raw scheduled flows, and log one line per mapping row.

    With ``charts``, the underlying series are written to the :func:`live_charts` table.
    """
    if charts:
        plant_verdicts = materialize(data.live_verdicts(scoring.chart_points_agg()))
        live_charts(workspace).replace(
            scoring.build_live_comparison_series(data.links, plant_verdicts)
        )
    else:
        plant_verdicts = data.live_verdicts()
    pair_verdicts = scoring.join_verdicts_to_pairs(
        data.pairs, plant_verdicts.drop("points")
    )
    verdicts = materialize(
        ledger.with_log_line(pair_verdicts, data.settings.run_date, "location_id")
    )
    workspace.logs.append(ledger.select_log_lines(verdicts))
    return verdicts


def live_charts(workspace: Workspace) -> StoredTable:
    return workspace.table("live_charts", LIVE_CHARTS_SCHEMA)


def consolidate(
    log_lines: DataFrame, threshold: float, workspace: Workspace
) -> DataFrame:
    """Overwrite the results CSV with the valid log lines, and quarantine the invalid ones."""
    results = ledger.results(log_lines, threshold)
    workspace.table("invalid_lines", INVALID_LINES_SCHEMA).replace(
        ledger.invalid_lines(log_lines)
    )
    workspace.results.replace(results)
    return results


def append_to_worklist(
    results: DataFrame, data: AuditData, workspace: Workspace
) -> DataFrame:
    """Append results missing from the stored worklist in one write, and return the new rows."""
    new_results = worklist.exclude_assigned_results(results, workspace.worklist.read())
    new_rows = worklist.worklist(new_results, data.owners)
    if not workspace.worklist.exists():
        workspace.worklist.replace(new_rows)
    elif not (new_rows := materialize(new_rows)).isEmpty():
        workspace.worklist.append(new_rows)
    return new_rows
