"""Tests for streaming tables under restarts, duplicate batches and out-of-order data."""

from datetime import date, datetime, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from meterproof.plans.data import AuditData
from meterproof.sources.stored import Batch
from meterproof.sources.workspace import Workspace
from meterproof.streaming.jobs import stream_late_postings
from meterproof.streaming.nominations import BurnSpells, FlowIntake, StreamingSnapshot
from meterproof.streaming.queue import ReviewQueue
from meterproof.streaming.scores import StreamingAlignment, StreamingVerdicts
from tests.builders import (
    make_arrow_table,
    body,
    make_dataframe,
    log_line,
    month,
    collect_sorted,
    write_tables,
)
from tests.scans import with_read_counter
from tests.shuffles import shuffled_rows

POSTED_AT = datetime(2016, 1, 4)


@pytest.fixture
def live(spark, tmp_path, out_dir):
    """Return a factory for streaming tables over one meter and one plant.

    The factory returns the table and a function that processes each batch twice,
    to check idempotency, and returns the table's sorted rows.
    """
    data_dir = write_tables(
        tmp_path / "tables",
        location_roles=[(1, 10, 1)],
        flow_roles=[(1, "delivery", -1)],
        locations=[(10, 3, "Meter", 1, "Ash", "North")],
        location_plants=[(10, 5)],
        plants=[(5, 1001)],
        pipe_attributes=[(3, "owner", "analyst_2")],
        series_payloads=[
            (1001, datetime(2018, 12, 1), body({0: 10, 1: 20, 2: 30}), None)
        ],
    )

    def make_table(table_cls):
        table = table_cls(AuditData(spark, data_dir), Workspace(spark, out_dir))
        batch_ids = count()

        def process_batch_twice(*feeds):
            batch_df = table.stack(
                *(
                    make_dataframe(spark, rows, name)
                    for rows, name in zip(feeds, table_cls.feeds)
                )
            )
            batch = Batch("test", next(batch_ids))
            table.take(batch_df, batch)
            table.take(batch_df, batch)
            return collect_sorted(table.read())

        return table, process_batch_twice

    return make_table


def flow(flow_date, volume, role=1, posted=POSTED_AT):
    return (role, flow_date, volume, 0, posted)


def test_late_row_updates_its_month_and_can_change_verdict(live):
    _, process_batch = live(StreamingVerdicts)
    ((_, n_months, _, verdict, _),) = process_batch(
        [flow(month(n), n + 1) for n in range(3)]
    )
    assert (n_months, verdict) == (3, "confirmed")
    ((_, n_months, _, verdict, _),) = process_batch([flow(month(1) + timedelta(9), 50)])
    assert (n_months, verdict) == (3, "issue")


def test_single_day_batch_rewrites_only_its_month_partition(live):
    verdicts, process_batch = live(StreamingVerdicts)
    process_batch([flow(month(n), n + 1) for n in range(3)])
    tables = (verdicts.totals, verdicts.verdicts.table)
    paths_before = {path for table in tables for path in table.live_paths()}
    process_batch([flow(month(1), 50)])
    (rewritten_path,) = paths_before - {
        path for table in tables for path in table.live_paths()
    }
    assert rewritten_path.endswith("month=2014-02-01")


def test_backfill_raises_when_populated_table_has_no_checkpoint(live):
    snapshot, process_batch = live(StreamingSnapshot)
    assert process_batch([flow(month(0), 5)]) == [(month(0), 10, 1001, 5, 1)]
    with pytest.raises(RuntimeError, match="lost its progress"):
        snapshot.backfill()


def test_late_batch_merges_two_burn_spells(live):
    _, process_batch = live(BurnSpells)
    days = [date(2014, 1, 30) + timedelta(n) for n in range(4)]
    assert process_batch(
        [flow(days[0], 1), flow(days[1], 2), flow(days[2], -9), flow(days[3], 4)]
    ) == [
        (1001, days[0], days[1], 2, 3),
        (1001, days[3], days[3], 1, 4),
    ]
    assert process_batch([flow(days[2], 3), flow(days[0], 1)]) == [
        (1001, days[0], days[3], 4, 11)
    ]


def test_intake_deduplicates_across_batches_and_records_rejection_reasons(live):
    intake, process_batch = live(FlowIntake)
    original = flow(month(0), None)
    reposted = flow(month(0), None, posted=POSTED_AT + timedelta(900))
    assert process_batch(
        [original, original, flow(None, 1), flow(month(0), 1, role=2)]
    ) == [original]
    assert process_batch([reposted, original, flow(month(0), 1, role=None)]) == [
        original,
        reposted,
    ]
    assert process_batch([]) == [original, reposted]
    assert collect_sorted(
        intake.quarantine.read().select("location_role_id", "reason")
    ) == [
        (1, "no_day"),
        (2, "unknown_location_role"),
        (None, "unknown_location_role"),
    ]


def test_intake_shuffles_batch_once_and_only_existing_rows_from_matching_hours(
    spark, live
):
    intake, _ = live(FlowIntake)
    rows = [
        flow(month(0), n, posted=POSTED_AT + timedelta(n // 100)) for n in range(2000)
    ]
    with shuffled_rows() as shuffle_counts:
        intake.take(make_dataframe(spark, rows, "flows"), Batch("test", 0))
    assert 2000 <= sum(shuffle_counts) < 2500
    new_row = flow(month(0), -1)
    with shuffled_rows() as shuffle_counts:
        intake.take(
            make_dataframe(spark, [rows[0], new_row, rows[-1]], "flows"),
            Batch("test", 1),
        )
    assert sum(shuffle_counts) < 300
    assert collect_sorted(intake.read()) == [new_row, *rows]


def test_intake_scans_batch_three_times_and_existing_rows_once(
    spark, live, monkeypatch
):
    intake, process_batch = live(FlowIntake)
    rows = [
        flow(month(n % 2), n, posted=POSTED_AT + timedelta(n // 10)) for n in range(100)
    ]
    process_batch(rows[:70])
    batch_rows_read, table_rows_read = (
        spark.sparkContext.accumulator(0) for _ in range(2)
    )
    original_read = intake.landed.read
    monkeypatch.setattr(
        intake.landed,
        "read",
        lambda months: with_read_counter(original_read(months), table_rows_read),
    )
    intake.take(
        with_read_counter(make_dataframe(spark, rows[60:], "flows"), batch_rows_read),
        Batch("test", 1),
    )
    assert (batch_rows_read.value, table_rows_read.value) == (3 * 40, 70)
    assert collect_sorted(original_read()) == sorted(rows)


def test_intake_quarantines_duplicate_rejects_and_distinguishes_nulls_by_column(live):
    intake, process_batch = live(FlowIntake)
    invalid_rows = [
        (None, None, None, None, POSTED_AT),
        flow(None, 1),
        flow(month(3), 1, role=None),
    ]
    assert process_batch(2 * invalid_rows[:2]) == []
    valid_rows = [
        (1, month(0), *volumes, POSTED_AT)
        for volumes in [(5, None), (None, 5), (None, None)]
    ]
    assert (
        process_batch([*valid_rows[:2], *valid_rows[:2], invalid_rows[2]])
        == valid_rows[:2]
    )
    assert process_batch([*valid_rows, invalid_rows[2]]) == valid_rows
    assert collect_sorted(intake.quarantine.read().drop("reason")) == [
        invalid_rows[n] for n in (1, 1, 2, 2, 0, 0)
    ]


def test_intake_validates_roles_above_broadcast_threshold_without_extra_shuffle(
    spark, tmp_path, out_dir, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "10000")
    data = AuditData(
        spark, write_tables(tmp_path, location_roles=[(n, n, 1) for n in range(1500)])
    )
    intake = FlowIntake(data, Workspace(spark, out_dir))
    rows = [flow(month(0), n) for n in range(4000)]
    unmatched_row = flow(month(0), 1, role=-1)
    with shuffled_rows() as shuffle_counts:
        intake.take(
            make_dataframe(spark, [*rows, unmatched_row], "flows"), Batch("test", 0)
        )
    assert not data.meters.is_small and sum(n >= len(rows) for n in shuffle_counts) == 1
    assert collect_sorted(intake.read()) == rows
    assert collect_sorted(intake.quarantine.read()) == [
        (*unmatched_row, "unknown_location_role")
    ]


def test_alignment_accepts_either_side_first_and_keeps_latest_fetched_value(live):
    alignment, process_batch = live(StreamingAlignment)
    newer_fetch = (1, 1001, datetime(2019, 3, 1), body({5: None}), None)
    older_fetch = (2, 1001, datetime(2019, 1, 1), body({5: 1, 6: 2}), None)
    malformed_fetch = (3, 1001, datetime(2019, 4, 1), "<html>", None)
    assert process_batch(
        [flow(month(0), 4), flow(month(6), 6)], [newer_fetch, malformed_fetch]
    ) == [(1001, month(0), 10, None, 4)]
    assert process_batch([flow(month(5), 5)], [older_fetch]) == [
        (1001, month(0), 10, None, 4),
        (1001, month(5), None, 1, 5),
        (1001, month(6), 2, 2, 6),
    ]
    assert collect_sorted(alignment.set_aside.read().select("fetch_id", "problem")) == [
        (3, "no_entry")
    ]


def test_confirmed_line_clears_review_queue_and_stale_issue_is_ignored(live):
    _, process_batch = live(ReviewQueue)
    issue_line = (1, "issue", log_line(10, 1001, "0.1", "2019-01-01"))
    confirmed_line = (2, "confirmed", log_line(10, 1001, "0.9", "2019-03-01"))
    stale_issue_line = (3, "issue", log_line(10, 1001, "0.2", "2019-02-01"))
    assert process_batch([issue_line]) == [(1001, 1, "0.1", "bad", "analyst_2")]
    assert process_batch([confirmed_line]) == []
    assert process_batch([stale_issue_line]) == []


def test_directory_source_is_streamed_in_place_and_only_new_files_are_processed(
    spark, tmp_path, out_dir
):
    landing_dir = tmp_path / "flows.parquet"
    landing_dir.mkdir()
    for name in ("location_roles", "locations"):
        pq.write_table(make_arrow_table([], name), tmp_path / f"{name}.parquet")
    for file_number, delay_days in enumerate([3, 2], 1):
        rows = [flow(POSTED_AT.date() - timedelta(delay_days), 1)]
        pq.write_table(
            make_arrow_table(rows, "flows"),
            landing_dir / f"delivery-{file_number}.parquet",
        )
        weekly_df = stream_late_postings(spark, str(tmp_path), out_dir=out_dir)
        assert collect_sorted(weekly_df) == [
            (None, POSTED_AT.date(), file_number, 1, 3)
        ]
