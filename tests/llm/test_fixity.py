"""Tests for WARC I/O and fixity audits, using synthetic, deliberately corrupted archives."""

import gzip
import io
from datetime import UTC, datetime
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from meterproof.llm import fixity, warc
from tests.llm.corpora import (
    LONG_TEXT,
    sort_rows,
    generate_words,
    collect_sorted,
    table,
    with_conflicting_columns,
)

CAPTURED_AT = datetime(2020, 1, 31, tzinfo=UTC)
PAGES_SCHEMA = "page_id bigint, url string, html string"
RECORDS = [
    warc.format_record(
        n, f"http://a.org/{n}", " ".join(generate_words(n, 80)), "2020-01-31T00:00:00Z"
    )
    for n in range(60)
]
GZIP_MEMBERS = [gzip.compress(record, mtime=0) for record in RECORDS]


def flipped(content: bytes, offset: int) -> bytes:
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset:][1:]


def replicas(
    tmp_path: Path, **files_by_replica: dict[str, list[bytes]]
) -> dict[str, str]:
    for replica, files in files_by_replica.items():
        (tmp_path / replica).mkdir()
        for name, parts in files.items():
            (tmp_path / replica / name).write_bytes(b"".join(parts))
    return {replica: str(tmp_path / replica) for replica in files_by_replica}


def test_edge_case_pages_round_trip_through_warc(spark, out_dir):
    nested_record = "WARC/1.1\r\nContent-Length: 1\r\n\r\né"
    rows = [
        (1, None, None),
        (None, "u", nested_record),
        (None, "u", nested_record),
        (2, "a b\r\n", LONG_TEXT),
    ]
    pages_df = with_conflicting_columns(table(spark, rows, PAGES_SCHEMA)).coalesce(1)
    assert warc.write_warc(pages_df, out_dir, CAPTURED_AT, file_bytes=400) == 4
    assert collect_sorted(warc.read_warc(spark, out_dir), "url", "block") == sort_rows(
        [
            ("", b""),
            *[("u", nested_record.encode())] * 2,
            ("a%20b%0D%0A", LONG_TEXT.encode()),
        ]
    )
    files = list(Path(out_dir).iterdir())
    assert len(files) == 2 and gzip.decompress(files[0].read_bytes()).startswith(
        b"WARC/1.1\r\n"
    )
    with pytest.raises(FileExistsError):
        warc.write_warc(pages_df, out_dir, CAPTURED_AT)


@given(st.booleans(), st.floats(0, 0.999), st.floats(0.5, 1))
def test_segments_cover_every_byte_of_corrupted_file(
    is_gzipped, corrupt_at, truncate_at
):
    content = b"".join((GZIP_MEMBERS if is_gzipped else RECORDS)[:10])
    content = flipped(content, int(corrupt_at * len(content)))[
        : int(truncate_at * len(content))
    ]
    offsets, lengths, _, records = zip(
        *warc.iter_segments(io.BytesIO(content), is_gzipped)
    )
    assert [*offsets, len(content)] == [
        sum(lengths[:n]) for n in range(len(lengths) + 1)
    ]
    assert sum(map(bool, records)) >= 3


@pytest.mark.parametrize("split_bytes", [700, 9000])
def test_split_read_matches_whole_file_read(spark, tmp_path, split_bytes):
    wrapper_record = warc.format_record(
        0, "nest", b"".join(RECORDS[:20]).decode(), "2020-01-31T00:00:00Z"
    )
    files = {
        "plain.warc": [
            *RECORDS[:9],
            wrapper_record,
            flipped(RECORDS[9], 0),
            *RECORDS[10:],
            b"WARC/1.",
        ],
        "zipped.warc.gz": [
            *GZIP_MEMBERS[:30],
            flipped(GZIP_MEMBERS[30], 99),
            bytes(20_000),
            *GZIP_MEMBERS[31:],
        ],
        "empty.warc": [],
    }
    replica_dir = replicas(tmp_path, a=files)["a"]
    unsplit_rows = collect_sorted(warc.read_warc(spark, replica_dir))
    assert sum(row[2] for row in unsplit_rows) == sum(
        len(b"".join(parts)) for parts in files.values()
    )
    assert (
        collect_sorted(warc.read_warc(spark, replica_dir, split_bytes=split_bytes))
        == unsplit_rows
    )


def test_audit_locates_corruption_by_majority_vote(spark, tmp_path):
    intact_files = {
        "plain 1+.warc": RECORDS,
        "zipped.warc.gz": GZIP_MEMBERS,
        "small.warc": RECORDS[:1],
    }
    altered_records = [*RECORDS[:7], flipped(RECORDS[7], -10), *RECORDS[8:]]
    corrupted_members = [
        *GZIP_MEMBERS[:30],
        flipped(GZIP_MEMBERS[30], 99),
        *GZIP_MEMBERS[31:59],
    ]
    replica_dirs = replicas(
        tmp_path,
        a=intact_files | {"plain 1+.warc": altered_records},
        b=intact_files
        | {"zipped.warc.gz": corrupted_members, "stray.warc": RECORDS[3:4]},
        c={name: parts for name, parts in intact_files.items() if name != "small.warc"},
    )
    findings_df = fixity.audit(
        fixity.hash_replicas(spark, replica_dirs, range_bytes=2000, fanout=6)
    )
    failures_df = findings_df.filter("status <> 'intact'")
    assert collect_sorted(
        failures_df, "replica", "file", "status", "offset", "url"
    ) == [
        ("a", "plain 1+.warc", "altered", sum(map(len, RECORDS[:7])), "http://a.org/7"),
        ("b", "stray.warc", "unexpected", 0, "http://a.org/3"),
        (
            "b",
            "zipped.warc.gz",
            "missing",
            sum(map(len, GZIP_MEMBERS[:59])),
            "http://a.org/59",
        ),
        (
            "b",
            "zipped.warc.gz",
            "unreadable",
            sum(map(len, GZIP_MEMBERS[:30])),
            "http://a.org/30",
        ),
        ("c", "small.warc", "missing", 0, "http://a.org/0"),
    ]
    assert findings_df.filter("status = 'intact'").count() == 6


def test_audit_skips_subtrees_with_matching_hashes(spark, tmp_path):
    altered_records = [*RECORDS[:59], flipped(RECORDS[59], -10)]
    replica_dirs = replicas(
        tmp_path, a={"x.warc": RECORDS}, b={"x.warc": altered_records}
    )
    forest = fixity.hash_replicas(spark, replica_dirs, range_bytes=2000, fanout=6)
    forest.levels[0] = forest.levels[0].filter("replica = 'a' OR node > 10000")
    assert collect_sorted(fixity.audit(forest), "replica", "status", "url") == [
        ("a", "intact", None),
        ("b", "altered", "http://a.org/59"),
    ]


def test_merkle_root_depends_on_record_order_but_not_other_files(spark, tmp_path):
    replica_dirs = replicas(
        tmp_path,
        alone={"x.warc": RECORDS[:3]},
        beside={"x.warc": RECORDS[:3], "y.warc": RECORDS, "z.warc": RECORDS[2::-1]},
    )
    single_file_roots, multi_file_roots = (
        dict(
            collect_sorted(
                fixity.hash_replicas(spark, {name: path}, 2000).roots(), "file", "root"
            )
        )
        for name, path in replica_dirs.items()
    )
    assert (
        single_file_roots["x.warc"]
        == multi_file_roots["x.warc"]
        != multi_file_roots["z.warc"]
    )


def test_empty_input(spark, out_dir):
    assert warc.write_warc(table(spark, [], PAGES_SCHEMA), out_dir, CAPTURED_AT) == 0
    assert fixity.audit(
        fixity.hash_replicas(spark, {"a": out_dir, "b": out_dir})
    ).isEmpty()
