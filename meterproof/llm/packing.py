"""Hierarchical multi-length packing of tokenised documents into training sequences.

Documents are hash-partitioned into pools of bounded size, which also mixes the sources. Within a
pool, each document is assigned to the shortest context tier that fits it. Documents longer than the
longest tier are first split into full windows. Tiers are packed from longest to shortest, and any
space left in a window is filled from the shorter tiers. Finally, each tier's sequences are grouped
into training steps with balanced attention cost.
"""

from array import array
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, count
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from meterproof.llm.batches import (
    ROW_OVERHEAD_BYTES,
    rechunk_batches,
    batch_from_rows,
    group_sorted_batches,
)
from meterproof.llm.byte_bpe import encode_text
from meterproof.llm.corpus import select_id_and_text, text_tag

POOL_BYTES = 4 * 1024 * 1024
PIECES_PER_BATCH = 128

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "context": pa.int32(),
        "step_id": pa.int64(),
        "device": pa.int32(),
        "ids": pa.binary(),
    }
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings for a training run.

    ``tiers`` lists the context lengths in ascending order, each a multiple of the previous one. In a
    step, each of the ``devices`` receives sequences from one tier that add up to the longest context.
    """

    tiers: tuple[int, ...] = (256, 512, 1024, 2048)
    devices: int = 8
    end_id: int = 1

    def __post_init__(self):
        tier_pairs = zip(self.tiers, self.tiers[1:])
        if min(self.tiers, default=0) < 1 or any(
            b <= a or b % a for a, b in tier_pairs
        ):
            raise ValueError(
                "tiers must be positive and rising, each a multiple of the one before"
            )


class Piece(NamedTuple):
    """A contiguous token span from the document at index ``doc`` in a pool."""

    length: int
    doc: int
    start: int

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        remainder = Piece(self.length - length, self.doc, self.start + length)
        return self._replace(length=length), remainder


class TierQueues:
    """Pieces not yet assigned to a window, each queued under the shortest tier that fits it."""

    def __init__(self, tiers: Sequence[int]):
        self._tiers = tiers
        self.queues: dict[int, list[Piece]] = {tier: [] for tier in tiers}

    def route(self, piece: Piece) -> None:
        insort(self.queues[self._tiers[bisect_left(self._tiers, piece.length)]], piece)

    def fill(self, capacity: int) -> Iterator[Piece]:
        """Dequeue pieces to fill one window, from its own tier first and then from shorter tiers."""
        while capacity and any(self.queues.values()):
            piece = self._longest_within(capacity) or self._cut_shortest(capacity)
            capacity -= piece.length
            yield piece

    def _longest_within(self, capacity: int) -> Piece | None:
        for queue in reversed(self.queues.values()):
            if queue and queue[0].length <= capacity:
                return queue.pop(
                    bisect_right(queue, capacity, key=attrgetter("length")) - 1
                )
        return None

    def _cut_shortest(self, capacity: int) -> Piece:
        piece, remainder = next(filter(None, self.queues.values())).pop(0).cut(capacity)
        self.route(remainder)
        return piece


def pack_documents(
    docs: DataFrame,
    tokenizer: tiktoken.Encoding,
    config: PackingConfig = PackingConfig(),
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenise and pack documents into sequences, returning one row per document piece.

    Each document is encoded as its token ids followed by ``config.end_id``, for a total of
    ``doc_tokens``. Every token belongs to exactly one piece. A piece covers ``length`` tokens from
    ``start``, stored in ``ids`` as little-endian 32-bit integers, and begins at ``offset`` in its
    sequence. The sequence has length ``context`` and is assigned to ``device`` in step ``step_id``.
    All sequences are full except the last in each pool (about ``pool_bytes`` of text), and all steps
    are full except the last in each pool and tier.

    Null or empty text encodes to just the end id. Rows with a null or duplicate ``doc_id`` are packed
    as separate documents. The result does not depend on the order or partitioning of the input.
    Other columns are ignored, and empty input gives an empty result.
    """
    texts = select_id_and_text(docs)
    n_bytes = (
        texts.agg(F.sum(F.octet_length("text") + ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack_pools(batches, tokenizer_bc.value, config, pool_bytes)

    hashed = texts.withColumn("lot", F.xxhash64("doc_id", text_tag()))
    pooled = hashed.withColumn("pool", F.pmod("lot", F.lit(n_bytes // pool_bytes + 1)))
    partitioned = pooled.repartition("pool").sortWithinPartitions("pool", "lot")
    return partitioned.mapInArrow(pack_partition, from_arrow_schema(_PIECES_SCHEMA))


def pack_tiers(
    lengths: Sequence[int], tiers: Sequence[int]
) -> dict[int, list[list[Piece]]]:
    """Pack documents of the given lengths into windows by tier. At most one window is partially filled."""
    pending = TierQueues(tiers)
    windows = {tier: [] for tier in tiers[::-1]}
    max_context = tiers[-1]
    for doc, length in enumerate(lengths):
        n_full, remainder = divmod(length, max_context)
        windows[max_context] += [
            [Piece(max_context, doc, n * max_context)] for n in range(n_full)
        ]
        if remainder:
            pending.route(Piece(remainder, doc, length - remainder))
    for tier, tier_windows in windows.items():
        while pending.queues[tier]:
            tier_windows.append(list(pending.fill(tier)))
    return windows


def balance_steps(
    windows: list[list[Piece]], per_device: int, devices: int
) -> Iterator[list[tuple[int, list[Piece]]]]:
    """Group one tier's windows into steps, each a list of ``(device, window)``.

    Each step takes windows of similar attention cost and assigns them to devices in snake order.
    """
    by_cost = sorted(
        windows, key=lambda window: -sum(piece.length**2 for piece in window)
    )
    device_order = [*range(devices), *reversed(range(devices))]
    for step in batched(by_cost, per_device * devices):
        yield [
            (device_order[n % len(device_order)], window)
            for n, window in enumerate(step)
        ]


def _pack_pools(
    batches: Iterator[pa.RecordBatch],
    tokenizer: tiktoken.Encoding,
    config: PackingConfig,
    pool_bytes: int,
) -> Iterator[pa.RecordBatch]:
    eos = array("I", [config.end_id])
    for pool, pool_batches in group_sorted_batches(batches, "pool"):
        sequence_ids = count(pool << 32)
        step_ids = count(pool << 32)
        for chunk in rechunk_batches(pool_batches, "text", 2 * pool_bytes):
            token_ids = [
                array("I", encode_text(tokenizer, text.as_py())) + eos
                for text in chunk["text"]
            ]
            pieces = _generate_piece_rows(
                chunk["doc_id"].to_pylist(), token_ids, config, sequence_ids, step_ids
            )
            for rows in batched(pieces, PIECES_PER_BATCH):
                yield batch_from_rows(rows, _PIECES_SCHEMA)


def _generate_piece_rows(
    doc_ids: list[int | None],
    token_ids: list[array],
    config: PackingConfig,
    sequence_ids: Iterator[int],
    step_ids: Iterator[int],
) -> Iterator[tuple]:
    for tier, windows in pack_tiers(
        [len(ids) for ids in token_ids], config.tiers
    ).items():
        for step in balance_steps(windows, config.tiers[-1] // tier, config.devices):
            step_id = next(step_ids)
            for device, window in step:
                sequence_id, offset = next(sequence_ids), 0
                for length, doc, start in window:
                    doc_fields = (doc_ids[doc], start, length, len(token_ids[doc]))
                    sequence_fields = (sequence_id, offset, tier, step_id, device)
                    yield *doc_fields, *sequence_fields, token_ids[doc][
                        start : start + length
                    ].tobytes()
                    offset += length
