"""Tests for stored tables, CSV reports, text logs and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from meterproof.sources import reports, scratch
from meterproof.sources.logs import VerdictLogs, read_log_files
from meterproof.sources.stored import Batch, Partitioning, StoredTable
from meterproof.sources.tables import SCHEMAS, read_table
from tests.builders import make_dataframe, month, collect_sorted
from tests.stops import stop_at_commit

SCHEMA = "month date, n bigint"


@pytest.fixture
def table(spark, out_dir):
    return StoredTable(spark, out_dir, SCHEMA, Partitioning("month"))


@pytest.fixture
def rows(spark):
    return lambda *values: make_dataframe(spark, values, SCHEMA)


def test_unwritten_table_reads_as_empty(table):
    assert not table.exists()
    assert table.read().dtypes == [("month", "date"), ("n", "bigint")]
    assert table.read().isEmpty()


def test_replace_preserves_snapshot_for_existing_readers(table, rows):
    table.replace(rows((month(0), 1)))
    snapshot_df = table.read()
    table.replace(rows((month(1), 2)))
    assert (collect_sorted(snapshot_df), collect_sorted(table.read())) == (
        [(month(0), 1)],
        [(month(1), 2)],
    )
    assert table.superseded() == [f"{table.path}/version=1"]


def test_failed_write_leaves_no_partial_output(table, rows):
    table.replace(rows((month(0), 1)))
    failing_df = rows((month(1), 2), (month(2), 3)).repartition(2)
    with pytest.raises(SparkRuntimeException, match="staged failure"):
        table.replace(
            failing_df.selectExpr(
                "month", "if(n = 3, raise_error('staged failure'), n) n"
            )
        )
    assert collect_sorted(table.read()) == [(month(0), 1)]
    assert [path.name for path in Path(table.path).iterdir()] == ["version=1"]


def test_merge_can_delete_all_rows_in_partition(table, rows):
    table.replace(rows((month(0), 1), (month(1), 1)))
    table.merge(
        rows((month(1), 0)),
        lambda target_df, deletes_df: target_df.join(deletes_df, "month", "left_anti"),
    )
    assert collect_sorted(table.read()) == [(month(0), 1)]


def test_compaction_merges_appends_and_preserves_batch_idempotency(table, rows):
    for batch_id in range(2):
        table.append(rows((month(0), batch_id)), Batch("a", batch_id))
    table.compact()
    table.append(rows((month(0), 9)), Batch("a", 1))
    assert collect_sorted(table.read()) == [(month(0), 0), (month(0), 1)]
    assert (len(table.live_paths()), len(table.superseded())) == (1, 2)


def test_merge_detects_concurrent_write(table, rows):
    def merge_with_concurrent_append(target_df, updates_df):
        table.append(rows((month(3), 3)))
        return updates_df

    with pytest.raises(RuntimeError, match="another writer"):
        table.merge(rows((month(0), 1)), merge_with_concurrent_append)
    assert collect_sorted(table.read()) == [(month(3), 3)]


def test_worklist_csv_round_trips_special_characters(spark, out_dir):
    # Synthetic names that exercise CSV writer and reader edge cases.
    names = [
        "",
        " a ",
        '"',
        '""',
        'a "b", c',
        "a\nb",
        "a\r\nb",
        "a\r",
        "\\",
        '\\"',
        "#",
        "NA",
    ]
    names.append("é" * 9000)
    rows = [
        ("NA", "1", name, "", "2", name, "s", n, name) for n, name in enumerate(names)
    ]
    schema = ", ".join(
        f"{name} {data_type}"
        for name, data_type in reports.WORKLIST_LAYOUT.columns.items()
    )
    report = reports.Report(spark, out_dir, reports.WORKLIST_LAYOUT)
    report.replace(make_dataframe(spark, rows, schema))
    assert collect_sorted(report.read()) == sorted(rows)


def test_report_survives_failed_write_and_interrupted_commit(spark, out_dir):
    def make_results_df(code_expr):
        df = spark.sql(f"SELECT date(NULL), {code_expr}, '1', '', 'N/A'")
        return df.toDF(*reports.RESULTS_LAYOUT.columns)

    report = reports.Report(spark, f"{out_dir}/results", reports.RESULTS_LAYOUT)
    report.replace(make_results_df("1L"))
    with pytest.raises(SparkRuntimeException, match="staged failure"):
        report.replace(make_results_df("bigint(raise_error('staged failure'))"))
    with stop_at_commit("results"):
        report.replace(make_results_df("2L"))
    assert collect_sorted(report.read().select("plant_code")) == [(1,)]
    report.replace(make_results_df("3L"))
    assert collect_sorted(
        spark.read.csv(report.path, header=True).select("plant_code")
    ) == [("3",)]
    assert sorted(path.name for path in Path(out_dir).iterdir()) == [
        "earlier",
        "results",
    ]


def test_read_table_reads_stored_table_with_multiple_appends(spark, out_dir):
    partitioning = Partitioning.by_hash("plant_id")
    plants_table = StoredTable(
        spark, f"{out_dir}/plants", SCHEMAS["plants"], partitioning
    )
    for plant_id in range(2):
        plants_table.append(make_dataframe(spark, [(plant_id, 7)], "plants"))
    assert collect_sorted(read_table(spark, out_dir, "plants")) == [(0, 7), (1, 7)]


def test_line_ids_are_monotonic_and_stable_across_appends(spark, out_dir):
    logs = VerdictLogs(spark, out_dir)
    initial_lines = [(5, "issue", "z"), (9, "issue", "y")]
    logs.start_from(make_dataframe(spark, initial_lines, "ledger_lines"))
    expected = [
        *initial_lines,
        (10, "undefined", "z"),
        (11, "issue", "y"),
        (12, "confirmed", "a"),
    ]
    for n_lines in (3, 4, 5):
        logs.append(make_dataframe(spark, [expected[n_lines - 1]], "ledger_lines"))
        assert (
            collect_sorted(
                logs.numbered(make_dataframe(spark, initial_lines, "ledger_lines"))
            )
            == expected[:n_lines]
        )


def test_read_required_raises_if_report_is_missing(spark, out_dir):
    with pytest.raises(FileNotFoundError):
        reports.Report(spark, out_dir, reports.RESULTS_LAYOUT).read_required()


def test_log_initialization_resumes_from_partial_state_and_is_idempotent(
    spark, out_dir
):
    lines = [
        (1, "issue", "a"),
        (2, "issue", "a"),
        (3, "issue", ""),
        (4, "confirmed", ' "b"\r '),
    ]
    logs = VerdictLogs(spark, out_dir)
    assert logs.read().isEmpty()
    logs.append(make_dataframe(spark, lines[:1], "ledger_lines"))
    for _ in range(2):
        logs.start_from(make_dataframe(spark, lines, "ledger_lines"))
        assert collect_sorted(logs.read()) == sorted(line[1:] for line in lines)


def test_missing_log_file_reads_as_empty(spark, tmp_path):
    (tmp_path / "good.txt").write_bytes(b"one\r\n\ntwo")
    paths = {
        "confirmed": str(tmp_path / "good.txt"),
        "issue": str(tmp_path / "missing.txt"),
    }
    expected = [("confirmed", line) for line in ("", "one", "two")]
    assert collect_sorted(read_log_files(spark, paths)) == expected


def test_staged_tables_use_session_checkpoint_dir_and_are_cleaned_up(spark, rows):
    checkpoint_root = Path(scratch.get_checkpoint_root(spark).removeprefix("file:"))
    with scratch.staged(rows((month(0), 1))) as staged_df:
        files = [Path(file.removeprefix("file:")) for file in staged_df.inputFiles()]
        assert files and all(
            file.exists() and file.is_relative_to(checkpoint_root) for file in files
        )
    assert not any(file.exists() for file in files)


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
