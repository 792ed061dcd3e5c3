"""Exact deduplication using Grace hash partitioning.

Records are spilled to a table in the shared directory and partitioned by a hash of their content.
A bucket that fits in memory is deduplicated with an open-addressing hash table that compares full
contents. Oversized buckets are spilled and repartitioned with a new hash until every bucket fits.

Rehashing cannot split a large group of identical records, so each spill first combines the
duplicates within a chunk into one record. At every level, this shrinks such a group by a factor of
the chunk size.
"""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterproof.llm.batches import MIN_CHUNK_ROWS, ROW_OVERHEAD_BYTES, rechunk_batches
from meterproof.llm.corpus import (
    WHITE_SPACE,
    select_id_and_text,
    filter_by_verdicts,
    text_tag,
)
from meterproof.llm.shards import bucket_count, find_skewed_buckets, assign_shards
from meterproof.operators.skew import skew_aware_join
from meterproof.sources.scratch import materialize, staged

BUCKET_BYTES = 16 * 1024 * 1024

# A record represents ``group_size`` documents. ``leader`` is the record it was merged into.
_RECORD_SCHEMA = (
    "record bigint, doc_id bigint, text_tag bigint, n_chars bigint, digest binary, "
    "content binary, leader bigint, group_size bigint"
)
_RECORD_FIELDS = [field.split()[0] for field in _RECORD_SCHEMA.split(", ")]
_RESULT_SCHEMA = "leader bigint, winner bigint, keep_id bigint, group_size bigint"


def exact_duplicates(
    docs: DataFrame, ignored: str = WHITE_SPACE, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256, text_tag`` for each row of ``docs``.

    Texts are duplicates if they are identical after removing the ASCII characters in ``ignored``.
    Each group keeps its longest original text, with ties broken by the smallest ``doc_id``. A
    task's hash table holds about ``bucket_bytes`` of text, or four texts if that is larger.

    Null text is treated as empty, and empty texts are duplicates of each other. A null ``doc_id``
    sorts last. Repeated rows are ordinary duplicates: all are returned and one is marked as kept.
    Other columns are ignored, and empty input produces an empty result.
    """
    first_pass = partial(
        _dedup_first_pass, ignored=ignored.encode("ascii"), max_bytes=bucket_bytes // 2
    )
    records = (
        select_id_and_text(docs)
        .select("*", text_tag())
        .mapInArrow(first_pass, _RECORD_SCHEMA)
    )
    return _settle(records, bucket_bytes, level=0).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "record = winner AS kept",
        "lower(hex(digest)) AS text_sha256",
        "text_tag",
    )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs`` that :func:`exact_duplicates` keeps, with all their columns."""
    return filter_by_verdicts(docs, exact_duplicates(docs, **options))


def find_first_occurrences(
    contents: Sequence[bytes], hashes: Sequence[int]
) -> np.ndarray:
    """Return the index of the first occurrence of each content value, using linear probing.

    Contents with the same hash are compared in full, so collisions cannot cause false matches.
    """
    mask = (2 << len(contents).bit_length()) - 1
    slots = [-1] * (mask + 1)
    first_indices = np.empty(len(contents), np.int64)
    for index, (content, hash_code) in enumerate(zip(contents, hashes)):
        slot = hash_code & mask
        while (entry := slots[slot]) >= 0 and (
            hashes[entry] != hash_code or contents[entry] != content
        ):
            slot = (slot + 1) & mask
        if entry < 0:
            slots[slot] = index
        first_indices[index] = slots[slot]
    return first_indices


def _settle(records: DataFrame, bucket_bytes: int, level: int) -> DataFrame:
    """Return every record, without its content, joined to the ``winner`` of its duplicate group."""
    with staged(records) as spilled:
        row_bytes = F.least(
            F.octet_length("content") + ROW_OVERHEAD_BYTES,
            F.lit(bucket_bytes // MIN_CHUNK_ROWS),
        )
        leaders = spilled.filter("record = leader")
        n_buckets = bucket_count(
            spilled, leaders.agg(F.sum(row_bytes)).first()[0] or 0, bucket_bytes
        )
        leaders = leaders.withColumn(
            "bucket", F.pmod(F.xxhash64("digest", F.lit(level)), n_buckets)
        )
        skewed_buckets = find_skewed_buckets(leaders, bucket_bytes, row_bytes)
        leaders = assign_shards(leaders, skewed_buckets, "record")

        results = (
            leaders.filter("n_shards = 1")
            .groupBy("bucket")
            .applyInArrow(_resolve_bucket, _RESULT_SCHEMA)
        )
        if not skewed_buckets.isEmpty():
            later_pass = partial(_dedup_later_pass, max_bytes=bucket_bytes)
            overflow = leaders.filter("n_shards > 1").repartition("bucket", "shard")
            overflow = (
                overflow.sortWithinPartitions("digest")
                .select(_RECORD_FIELDS)
                .mapInArrow(later_pass, _RECORD_SCHEMA)
            )
            overflow_results = _settle(
                overflow, bucket_bytes, level + 1
            ).withColumnRenamed("record", "leader")
            results = results.unionByName(overflow_results.select(results.columns))

        members = spilled.select("record", "doc_id", "text_tag", "digest", "leader")
        with staged(results) as results:
            return materialize(
                skew_aware_join(members, results, "leader").drop("leader")
            )


def _dedup_first_pass(
    batches: Iterable[pa.RecordBatch], ignored: bytes, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    next_record_id = TaskContext.get().partitionId() << 33
    for chunk in rechunk_batches(batches, "text", max_bytes):
        texts = chunk["text"].cast(pa.binary()).to_pylist()
        contents = [text.translate(None, ignored) for text in texts]
        record_ids = next_record_id + np.arange(len(chunk))
        next_record_id += len(chunk)
        columns = {
            "record": record_ids,
            "doc_id": chunk["doc_id"],
            "text_tag": chunk["text_tag"],
            "n_chars": pc.utf8_length(chunk["text"]).cast(pa.int64()),
            "digest": [hashlib.sha256(content).digest() for content in contents],
            "content": contents,
            "leader": record_ids,
            "group_size": np.ones(len(chunk), np.int64),
        }
        yield _combine_duplicates(pa.record_batch(columns))


def _dedup_later_pass(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    return map(_combine_duplicates, rechunk_batches(batches, "content", max_bytes))


def _combine_duplicates(records: pa.RecordBatch) -> pa.RecordBatch:
    """Set each record's ``leader`` to its group's survivor, and null the content of the others."""
    survivor_indices, group_sizes = _select_survivors(records)
    updates = {
        "content": pc.if_else(
            survivor_indices == np.arange(len(survivor_indices)),
            records["content"],
            None,
        ),
        "leader": records["record"].take(survivor_indices),
        "group_size": group_sizes,
    }
    return pa.record_batch(
        {name: updates.get(name, records[name]) for name in _RECORD_FIELDS}
    )


def _resolve_bucket(bucket: pa.Table) -> pa.Table:
    survivor_indices, group_sizes = _select_survivors(bucket)
    record_ids = bucket["record"]
    doc_ids = bucket["doc_id"]
    columns = [
        record_ids,
        record_ids.take(survivor_indices),
        doc_ids.take(survivor_indices),
        group_sizes,
    ]
    return pa.table(columns, names=["leader", "winner", "keep_id", "group_size"])


def _select_survivors(
    records: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each record, the index of its group's top-ranked row and the total group size."""
    hashes = [int.from_bytes(digest[:8]) for digest in records["digest"].to_pylist()]
    group_ids = find_first_occurrences(records["content"].to_pylist(), hashes)
    sort_keys = [
        ("n_chars", "descending"),
        ("doc_id", "ascending"),
        ("text_tag", "ascending"),
    ]
    sorted_indices = pc.sort_indices(records, sort_keys).to_numpy().astype(np.int64)
    top_rank = np.full(len(group_ids), len(group_ids))
    group_sizes = np.zeros(len(group_ids), np.int64)
    np.minimum.at(top_rank, group_ids[sorted_indices], np.arange(len(group_ids)))
    np.add.at(group_sizes, group_ids, records["group_size"].to_numpy())
    return sorted_indices[top_rank[group_ids]], group_sizes[group_ids]
