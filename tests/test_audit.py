"""Tests for jobs that persist data: output contents, idempotency and crash recovery."""

from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterproof.cli import main
from meterproof.operators.flows import within
from meterproof.plans.auditing import jobs as auditing
from meterproof.plans.auditing import stages
from meterproof.plans.reporting import jobs as reporting
from meterproof.plans.review import jobs as review
from meterproof.settings import Settings
from meterproof.sources.reports import SNAPSHOT_LAYOUT, Report
from meterproof.sources.tables import SchemaMismatch, read_table
from meterproof.sources.workspace import Workspace
from tests import awkward
from tests.builders import make_dataframe, log_line, collect_sorted, write_tables
from tests.compare import assert_matches_definition, run_definition
from tests.stops import stop_at_commit


def read_report_lines(report):
    """Return the header and data lines of a small report, which must be a single CSV file."""
    (file,) = Path(report.path).rglob("*.csv")
    header, *lines = file.read_text(encoding="utf-8").splitlines()
    return header, lines


def collect_outputs(workspace):
    outputs = (
        workspace.snapshot,
        workspace.logs,
        workspace.results,
        workspace.worklist,
    )
    return [collect_sorted(output.read()) for output in outputs]


@pytest.fixture(scope="module")
def finished(spark, awkward_dir, tmp_path_factory):
    """Run one uninterrupted audit and return its workspace."""
    workspace = Workspace(spark, str(tmp_path_factory.mktemp("finished")))
    auditing.audit_end_to_end(spark, awkward_dir, out_dir=workspace.path)
    return workspace


def test_reports_have_expected_headers_and_snapshot_is_sorted(finished):
    assert (
        read_report_lines(finished.results)[0]
        == "date_attr,plant_code,loc_id,R2,status"
    )
    assert read_report_lines(finished.worklist)[0].startswith(
        "Analyst,Pipeline,Location Name,"
    )
    header, lines = read_report_lines(finished.snapshot)
    assert header == "month,location_id,plant_code,measured"
    records = [line.split(",") for line in lines]
    sort_keys = [
        (float(plant or "inf"), int(location), month)
        for month, location, plant, _ in records
    ]
    assert sort_keys == sorted(sort_keys)


def test_audit_recovers_from_crash_between_stages_and_is_idempotent(
    spark, awkward_dir, out_dir, finished
):
    with stop_at_commit("results"):
        auditing.audit_end_to_end(spark, awkward_dir, out_dir=out_dir)
    workspace = Workspace(spark, out_dir)
    expected = collect_outputs(finished)
    assert workspace.snapshot.exists() and not workspace.results.exists()
    for _ in range(2):
        auditing.audit_end_to_end(spark, awkward_dir, out_dir=out_dir)
        assert collect_outputs(workspace) == expected
    assert len(list(Path(workspace.worklist.path).rglob("*.csv"))) == 1


def test_live_mode_logs_one_line_per_mapping_row(spark, awkward_dir, out_dir):
    auditing.audit_end_to_end(
        spark, awkward_dir, only=["reconcile"], live=True, out_dir=out_dir
    )
    existing_lines = [line[1:] for line in awkward.tables()["ledger_lines"]]
    new_lines = [
        (r["verdict"], r["log_line"])
        for r in run_definition("reconcile_pairs", awkward_dir)
    ]
    workspace = Workspace(spark, out_dir)
    assert collect_sorted(workspace.logs.read()) == sorted(
        existing_lines + [line for line in new_lines if line[1]]
    )
    assert not workspace.snapshot.exists() and not workspace.results.exists()


def test_plant_code_unparseable_from_logs_is_logged_once(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path / "tables", **(awkward.tables() | {"plants": [(5, -5)]})
    )
    for _ in range(2):
        (verdict,) = auditing.reconcile_plants(
            spark, data_dir, out_dir=out_dir
        ).collect()
    lines = collect_sorted(Workspace(spark, out_dir).logs.read())
    assert lines.count(("undefined", verdict.log_line)) == 1


def test_validates_inputs_before_writing(spark, tmp_path, out_dir):
    data_dir = write_tables(tmp_path / "tables")
    invalid_table = pa.table({"pipe_id": ["7"], "attr_name": ["x"]})
    pq.write_table(invalid_table, f"{data_dir}/pipe_attributes.parquet")
    error_pattern = (
        "pipe_id: should be bigint, is string.*attr_value: should be string, is missing"
    )
    with pytest.raises(SchemaMismatch, match=error_pattern):
        auditing.audit_end_to_end(spark, data_dir, out_dir=out_dir)
    with pytest.raises(SchemaMismatch, match="flows: table is missing"):
        auditing.audit_end_to_end(spark, str(tmp_path), out_dir=out_dir)
    with pytest.raises(ValueError, match="no stage"):
        auditing.audit_end_to_end(spark, data_dir, only=["plot"], out_dir=out_dir)
    assert not Path(out_dir).exists()


def test_reconciles_external_snapshot_csv_into_new_logs(
    spark, awkward_dir, tmp_path, out_dir
):
    snapshot_path = tmp_path / "delivered.csv"
    snapshot_path.write_text(
        "\n".join(line for _, line in awkward.tables()["snapshot_lines"])
    )
    verdicts_df = auditing.reconcile_snapshot_file(
        spark, awkward_dir, csv_path=str(snapshot_path), out_dir=out_dir
    )
    assert_matches_definition(verdicts_df, "reconcile_snapshot_file", awkward_dir)
    log_counts = Counter(
        row.log_name for row in Workspace(spark, out_dir).logs.read().collect()
    )
    assert log_counts == Counter(
        row.verdict for row in verdicts_df.collect() if row.verdict != "pending"
    )


@pytest.mark.parametrize(
    ("job", "set_aside", "schema", "n_set_aside"),
    [
        (reporting.load_reported_series, "unusable_payloads", "problem string", 14),
        (reporting.merge_reported_revisions, "unusable_answers", "problem string", 16),
        (review.import_ledger, "invalid_lines", stages.INVALID_LINES_SCHEMA, 7),
        (review.consolidate_ledger, "invalid_lines", stages.INVALID_LINES_SCHEMA, 7),
    ],
)
def test_load_is_idempotent_for_valid_and_rejected_rows(
    spark, awkward_dir, out_dir, job, set_aside, schema, n_set_aside
):
    job(spark, awkward_dir, out_dir=out_dir)
    assert_matches_definition(
        job(spark, awkward_dir, out_dir=out_dir), job.__name__, awkward_dir
    )
    assert (
        Workspace(spark, out_dir).table(set_aside, schema).read().dropna().count()
        == n_set_aside
    )


def test_consolidates_log_files_into_results_csv(spark, tmp_path, out_dir):
    lines = {
        "confirmed": log_line("12;11", 1001, "0.9000"),
        "issue": log_line(13, 1002, "0.0000"),
        "undefined": log_line(14, 1003, "undefined"),
    }
    for name, line in lines.items():
        (tmp_path / name).write_text(f"{line}\n\n")
    log_files = {name: str(tmp_path / name) for name in lines}
    review.consolidate_ledger(
        spark, str(tmp_path), log_files=log_files, out_dir=out_dir
    )
    assert sorted(read_report_lines(Workspace(spark, out_dir).results)[1]) == [
        "2019-01-31,1001,12;11,0.9000,good",
        "2019-01-31,1002,13,0.0000,bad",
        "2019-01-31,1003,14,undefined,N/A",
    ]


def test_builds_worklist_from_existing_results_file(spark, awkward_dir, out_dir):
    lines = [
        (1, "issue", log_line("8;1", 77, "0.2")),
        (2, "issue", log_line(1, 78, "")),
    ]
    stages.consolidate(
        make_dataframe(spark, lines, "ledger_lines"), 0.5, Workspace(spark, out_dir)
    )
    settings = Settings(analysts=("analyst_4",))
    worklist_df = review.review_worklist(
        spark, awkward_dir, settings, consolidate=False, out_dir=out_dir
    )
    assert collect_sorted(worklist_df) == [
        (None, "NA", "NA", "NA", "1", "NA", "NA", "NA", 78, ""),
        (None, "analyst_4", "2", "Meter 8", "8;1", "3", "Ash", "North", 77, "0.2"),
    ]


def test_cli_assigns_external_results_and_rejects_malformed_records(
    spark, awkward_dir, tmp_path, out_dir
):
    header = "date_attr,plant_code,loc_id,R2,status"
    results_path = tmp_path / "results.csv"
    # Synthetic records: two parseable and three malformed.
    valid_records = ['someday,77,"8;1,x",0.5000,', "2019-01-31,78,,,N/A"]
    malformed_records = [
        "2019-01-31,79,1,0.1",
        "2019-01-31,79,1,0.1,bad,x",
        "2019-01-31,79.0,1,0.1,bad",
    ]
    results_path.write_text(
        "\r\n".join([header, *valid_records, header, *malformed_records])
    )
    dir_args = ["--data", awkward_dir, "--out", out_dir]
    for _ in range(2):
        main(["hand-out", str(results_path), *dir_args, "--analysts", "analyst_4"])
    workspace = Workspace(spark, out_dir)
    assert collect_sorted(workspace.worklist.read()) == [
        ("NA", "NA", "NA", "", "NA", "NA", "NA", 78, ""),
        ("analyst_4", "2", "Meter 8", "8;1,x", "3", "Ash", "North", 77, "0.5000"),
    ]
    rejected_df = workspace.table("rejected_results", "record string").read()
    assert collect_sorted(rejected_df) == [(record,) for record in malformed_records]


def test_individual_jobs_sharing_workspace_match_end_to_end_audit(
    spark, awkward_dir, out_dir, finished
):
    review.review_worklist(spark, awkward_dir, out_dir=out_dir)
    for job in (
        auditing.reconcile_plants,
        review.consolidate_ledger,
        review.review_worklist,
    ):
        job(spark, awkward_dir, out_dir=out_dir)
    workspace = Workspace(spark, out_dir)
    assert collect_outputs(workspace) == collect_outputs(finished)
    assert sorted(read_report_lines(workspace.results)[1]) == sorted(
        read_report_lines(finished.results)[1]
    )


def test_resumed_worklist_appends_each_result_exactly_once(spark, awkward_dir, out_dir):
    with stop_at_commit("worklist"):
        review.resume_worklist(spark, awkward_dir, out_dir=out_dir)
    appended_df = review.resume_worklist(spark, awkward_dir, out_dir=out_dir)
    assert review.resume_worklist(spark, awkward_dir, out_dir=out_dir).isEmpty()
    assert_matches_definition(appended_df, "resume_worklist", awkward_dir)
    assert collect_sorted(Workspace(spark, out_dir).worklist.read()) == collect_sorted(
        appended_df.drop("line_id")
    )


def test_retry_updates_only_retried_plants(spark, awkward_dir, out_dir):
    before = review.current_verdicts(spark, awkward_dir, out_dir=out_dir).collect()
    retried = auditing.retry_unscored(spark, awkward_dir, out_dir=out_dir).collect()
    table = review.current_verdict_table(Workspace(spark, out_dir))
    after = table.read().collect()
    verdicts = {
        row.plant_code: row.verdict for row in retried if row.verdict != "pending"
    }
    assert verdicts[awkward.code(19)] == verdicts[awkward.code(13)] == "confirmed"
    assert {
        row.plant_code: row.verdict for row in after if row not in before
    } == verdicts
    assert all(row in after for row in before if row.plant_code not in verdicts)
    auditing.retry_unscored(spark, awkward_dir, out_dir=out_dir)
    assert sorted(table.read().collect()) == sorted(after)


def test_stored_findings_persist_after_source_checks_are_removed(
    spark, awkward_dir, tmp_path, out_dir
):
    no_checks_dir = write_tables(
        tmp_path / "tables", **(awkward.tables() | {"review_checks": []})
    )
    for data_dir in (no_checks_dir, awkward_dir, awkward_dir, no_checks_dir):
        result_df = review.apply_review_findings(spark, data_dir, out_dir=out_dir)
    assert_matches_definition(result_df, "apply_review_findings", awkward_dir)


def test_cli_resumes_from_existing_log_files(spark, tmp_path, out_dir, empty_dir):
    (tmp_path / "good.txt").write_text(log_line("12;11", 1001, "0.9000") + "\n")
    missing_path = str(tmp_path / "missing.txt")
    log_args = [
        "--confirmed",
        str(tmp_path / "good.txt"),
        "--issue",
        missing_path,
        "--undefined",
        missing_path,
    ]
    main(["adopt", "--out", out_dir, *log_args])
    main(
        [
            "audit",
            "--data",
            empty_dir,
            "--out",
            out_dir,
            "--stages",
            "consolidate",
            "worklist",
        ]
    )
    workspace = Workspace(spark, out_dir)
    assert read_report_lines(workspace.results)[1] == [
        "2019-01-31,1001,12;11,0.9000,good"
    ]
    assert read_report_lines(workspace.worklist)[1] == [
        "NA,NA,NA,12;11,NA,NA,NA,1001,0.9000"
    ]


def test_cli_lists_and_runs_jobs(spark, awkward_dir, out_dir, capsys):
    main(["list"])
    assert "score_plants" in capsys.readouterr().out
    dir_args = ["--data", awkward_dir, "--out", out_dir]
    main(["run", "location_owners", *dir_args, "--analysts", "analyst_3"])
    stored_df = (
        Workspace(spark, out_dir)
        .table("returned/location_owners", "analyst string")
        .read()
    )
    assert set(collect_sorted(stored_df)) == {("analyst_3",)}
