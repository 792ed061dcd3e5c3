"""Distributed reading and writing of WARC files (ISO 28500), plain or gzipped per record.

Files are streamed through PyArrow filesystems, so a folder can be a local or mounted path, or an
``hdfs:``, ``s3:`` or ``gs:`` URI. Each task buffers a few megabytes of records at a time.
"""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import count
from typing import BinaryIO, NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from meterproof.llm.batches import ROW_OVERHEAD_BYTES, batch_from_rows
from meterproof.sources.folders import HadoopFolder

FILE_BYTES = 1024**3
SPLIT_BYTES = 2 * FILE_BYTES
READ_BYTES = 16 * 1024
BUFFER_BYTES = 4 * 1024 * 1024
MAX_HEADER_BYTES = 1024 * 1024
TASK_BYTES = 128 * 1024 * 1024

GZIP_START = b"\x1f\x8b\x08"
WARC_START = b"WARC/1."
BLANK_LINE = b"\r\n\r\n"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_HEADER_FIELD_PATTERN = re.compile(rb"\r\n([\w-]+):[ \t]*([^\r\n]*)")
_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "sha256": pa.binary(),
        "readable": pa.bool_(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "block": pa.binary(),
    }
)


class Record(NamedTuple):
    """A record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes


class Segment(NamedTuple):
    """A byte range of a file and its parsed record, which is ``None`` if the range is corrupt."""

    offset: int
    length: int
    sha256: bytes
    record: Record | None


def write_warc(
    pages: DataFrame, folder: str, captured_at: datetime, file_bytes: int = FILE_BYTES
) -> int:
    """Write ``page_id, url, html`` to a new folder as resource records and return their count.

    A null URL or page is written as empty, and control characters in a URL are percent-encoded.
    Every row gets a record, including duplicates. A file is moved to its final name only once it
    is complete, so a retried task overwrites the output of its earlier attempt.
    """
    HadoopFolder(pages.sparkSession, folder).claim("")
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(
        _write_files, folder=folder, date=date, file_bytes=file_bytes
    )
    rows = pages.select("page_id", "url", "html").fillna("", ["url", "html"])
    return (
        rows.mapInArrow(write_partition, "n_records bigint").groupBy().sum().first()[0]
        or 0
    )


def read_warc(
    spark: SparkSession,
    folder: str,
    blocks: bool = True,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read a folder's WARC files, returning one row per record or corrupt byte range.

    ``file, offset, length`` locate the stored bytes, ``sha256`` is their hash, and together the
    rows cover every byte. ``record_id, record_type, url, block`` are null where a row is not
    ``readable``. If ``blocks`` is false, the ``block`` column is omitted.

    A file larger than ``split_bytes`` is split across tasks, at the cost of an extra pass to find
    record boundaries.
    """
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.{warc,warc.gz}"
    )
    splits = files.where("length > 0").selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file",
        "length",
        f"explode(sequence(0L, length - 1, {split_bytes}L)) AS start",
    )
    splits = splits.withColumn("stop", F.least(F.col("start") + split_bytes, "length"))
    n_splits, n_bounds, n_bytes = splits.selectExpr(
        "count(*)", "count_if(start > 0)", "zeroifnull(sum(stop - start))"
    ).first()
    n_tasks = max(spark.sparkContext.defaultParallelism, n_bytes // TASK_BYTES)
    aligned = (
        _align_splits_to_records(splits, folder, min(n_bounds, n_tasks))
        if n_bounds
        else splits
    )
    partitioned = aligned.select("file", "start", "stop").repartition(
        max(min(n_splits, n_tasks), 1)
    )
    read_partition = partial(_read_splits, folder=folder, blocks=blocks)
    records = partitioned.mapInArrow(read_partition, from_arrow_schema(_RECORDS_SCHEMA))
    return records if blocks else records.drop("block")


def format_record(page_id: int | None, url: str, html: str, date: str) -> bytes:
    block = html.encode()
    url = re.sub(r"[\x00-\x20]", lambda match: f"%{ord(match[0]):02X}", url)
    header = [
        "WARC/1.1",
        "WARC-Type: resource",
        f"WARC-Record-ID: <{uuid5(NAMESPACE_URL, f'{page_id} {date} {url}').urn}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {url}",
        f"WARC-Block-Digest: sha256:{base64.b32encode(hashlib.sha256(block).digest()).decode()}",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {len(block)}",
    ]
    return BLANK_LINE.join(["\r\n".join(header).encode(), block, b""])


def iter_segments(
    file: BinaryIO, is_gzipped: bool, offset: int = 0, stop: int | None = None
) -> Iterator[Segment]:
    """Yield a file's segments from ``offset``, limited to those starting before ``stop`` if given.

    Corrupt data yields a segment with no record, which extends to the next possible record start.
    """
    size = file.seek(0, io.SEEK_END)
    while offset < (size if stop is None else min(stop, size)):
        file.seek(offset)
        record = _read_gzip_record(file) if is_gzipped else _parse_record(file, size)
        end = (
            file.tell()
            if record
            else _find(file, GZIP_START if is_gzipped else WARC_START, offset)
        )
        file.seek(offset)
        digest = hashlib.sha256()
        for start in range(offset, end, BUFFER_BYTES):
            digest.update(file.read(min(BUFFER_BYTES, end - start)))
        yield Segment(offset, end - offset, digest.digest(), record)
        offset = end


def resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path or URI to a PyArrow filesystem and a path within it."""
    if not re.match("[a-z0-9]+:", folder):
        return LocalFileSystem(), folder
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", folder), safe="/:@"))


def _write_files(
    batches: Iterable[pa.RecordBatch], folder: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, path = resolve_filesystem(folder)
    task = TaskContext.get()
    rows = (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )
    members = (
        zlib.compress(format_record(*row, date), wbits=_GZIP_WBITS) for row in rows
    )
    for file_index, first_member in zip(count(), members):
        name = f"pages-{task.partitionId():05}-{file_index:04}.warc.gz"
        tmp_path = f"{path}/.{name}.{task.taskAttemptId()}"
        n_records = 1
        with fs.open_output_stream(
            tmp_path, compression=None, buffer_size=BUFFER_BYTES
        ) as file:
            file.write(first_member)
            while file.tell() < file_bytes and (member := next(members, None)):
                file.write(member)
                n_records += 1
        fs.move(tmp_path, f"{path}/{name}")
        yield pa.record_batch({"n_records": [n_records]})


def _align_splits_to_records(splits: DataFrame, folder: str, n_tasks: int) -> DataFrame:
    """Move each split boundary forward to the end of the segment that contains it.

    A scan that starts mid-record resynchronizes at the next record. If a split lies entirely
    inside one record, an earlier scan ends at a later offset, and that offset takes precedence.
    """
    non_final = (
        splits.where("stop < length")
        .select("file", "start", "stop")
        .repartition(n_tasks)
    )
    scanned = non_final.mapInArrow(
        partial(_scan_split_ends, folder=folder), non_final.schema
    )
    file_window = Window.partitionBy("file").orderBy("start")
    return (
        scanned.union(splits.where("stop = length").select(non_final.columns))
        .withColumn("stop", F.max("stop").over(file_window))
        .withColumn("start", F.lag("stop", default=0).over(file_window))
    )


def _scan_split_ends(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scans = (_iter_split_segments(folder, **split) for split in batch.to_pylist())
        ends = [
            max(segment.offset + segment.length for segment in scan) for scan in scans
        ]
        yield batch.drop_columns("stop").append_column(
            "stop", pa.array(ends, pa.int64())
        )


def _read_splits(
    batches: Iterable[pa.RecordBatch], folder: str, blocks: bool
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        for *metadata, record in _iter_split_segments(folder, **split):
            fields, block = record or ({}, None)
            headers = map(
                fields.get, ("warc-record-id", "warc-type", "warc-target-uri")
            )
            rows.append(
                (
                    split["file"],
                    *metadata,
                    bool(record),
                    *headers,
                    block if blocks else None,
                )
            )
            n_bytes += ROW_OVERHEAD_BYTES + len(block or b"")
            if n_bytes >= BUFFER_BYTES:
                yield batch_from_rows(rows, _RECORDS_SCHEMA)
                rows, n_bytes = [], 0
    if rows:
        yield batch_from_rows(rows, _RECORDS_SCHEMA)


def _iter_split_segments(
    folder: str, file: str, start: int, stop: int
) -> Iterator[Segment]:
    fs, path = resolve_filesystem(folder)
    with io.BufferedReader(
        fs.open_input_file(f"{path}/{file}"), BUFFER_BYTES
    ) as reader:
        yield from iter_segments(reader, file.endswith(".gz"), start, stop)


def _read_gzip_record(file: BinaryIO) -> Record | None:
    """Read the record in the gzip member at the current offset, advancing to the member's end."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = io.BytesIO()
    try:
        while not decompressor.eof and (data := file.read(READ_BYTES)):
            content.write(decompressor.decompress(data))
    except zlib.error:
        return None
    file.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    size = content.tell()
    content.seek(0)
    return _parse_record(content, size) if decompressor.eof else None


def _parse_record(file: BinaryIO, size: int) -> Record | None:
    """Parse the record at the current offset, advancing to the record's end."""
    start, head = file.tell(), file.read(READ_BYTES)
    if not head.startswith(WARC_START):
        return None
    if BLANK_LINE not in head:
        head += file.read(MAX_HEADER_BYTES)
    header = head.partition(BLANK_LINE)[0]
    fields = {
        k.decode().lower(): v.decode(errors="replace")
        for k, v in _HEADER_FIELD_PATTERN.findall(header)
    }
    length = fields.get("content-length", "").strip()
    if not re.fullmatch("[0-9]{1,18}", length) or start + int(length) > size:
        return None
    file.seek(start + len(header) + len(BLANK_LINE))
    block = file.read(int(length))
    return Record(fields, block) if file.read(len(BLANK_LINE)) == BLANK_LINE else None


def _find(file: BinaryIO, marker: bytes, after: int) -> int:
    """Return the offset of the first ``marker`` past ``after``, or the file size if not found."""
    for start in count(after + 1, READ_BYTES):
        file.seek(start)
        window = file.read(READ_BYTES + len(marker) - 1)
        if marker in window:
            return start + window.index(marker)
        if len(window) <= READ_BYTES:
            return start + len(window)
