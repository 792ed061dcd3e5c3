"""Near-duplicate detection with SimHash, using a range join on per-segment bit counts.

Each fingerprint is embedded as a point with one axis per segment, whose coordinate is the number
of set bits in that segment. Flipping a bit changes one coordinate by one, so Manhattan distance is
a lower bound on Hamming distance.

Two points within distance ``d`` differ on at most ``d`` axes. The axes are grouped into bundles,
and there is one grid per combination of ``d`` bundles, whose cells ignore those bundles and have
unit width on all other axes. Any two such points share a cell in at least one grid, so the range
join does not need to check neighbouring cells. Candidate pairs in a cell are pruned by the
Manhattan bound, then verified by exact Hamming distance. Each task emits only a spanning forest of
its edges.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterproof.llm.batches import rechunk_batches, range_pairs
from meterproof.llm.corpus import select_id_and_text, filter_by_verdicts, text_tag
from meterproof.llm.shards import (
    bucket_count,
    find_skewed_buckets,
    explode_shards,
    assign_shards,
)
from meterproof.operators.graphs import connected_components, follow, union_edges
from meterproof.operators.skew import skew_aware_join
from meterproof.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
SEGMENT_BITS = 2
SHINGLES_PER_BATCH = 65_535
POINTS_PER_CELL = 64
POINTS_PER_TASK = 200_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash: the bits set in over half of its word shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = zip(
        *(islice(words, n, None) for n in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    votes, n_shingles = np.zeros(64, np.int64), 0
    while packed := b"".join(islice(hashes, SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(packed, np.uint8)).reshape(-1, 64)
        votes += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(np.packbits(2 * votes > n_shingles), signed=True)


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id, text_tag, bits`` per document, with the fingerprint as a bigint."""
    return (
        select_id_and_text(docs)
        .select("*", text_tag())
        .mapInArrow(
            partial(_fingerprint_batches, shingle_words=shingle_words),
            "doc_id bigint, text_tag bigint, bits bigint",
        )
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id, kept, text_tag`` for every row of ``docs``.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. Fingerprints that differ in at
    most ``max_distance`` bits are linked, with no false negatives. Each connected component is
    identified by its smallest ``doc_id``, which is the document kept.

    A text shorter than one shingle is treated as a single shingle. A null or blank text has
    fingerprint zero and is linked like any other. A null ``doc_id`` sorts last, and duplicate rows
    get the same result. Other columns are ignored, and empty input gives an empty result.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    sort_key = F.struct(F.isnull("doc_id").alias("is_unnamed"), "doc_id", "text_tag")
    points = materialize(
        fingerprints.groupBy("bits").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        hamming_links(points.select("bits"), max_distance)
    )
    points = materialize(
        follow(points.withColumn("group", F.col("bits")), "group", components)
    )
    canonical_docs = points.groupBy("group").agg(F.min("first").alias("first"))
    labeled = materialize(
        skew_aware_join(points.select("bits", "group"), canonical_docs, "group")
    )
    return skew_aware_join(fingerprints, labeled, "bits").select(
        "doc_id",
        F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        (sort_key == F.col("first")).alias("kept"),
        "text_tag",
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate ``docs`` to one row per :func:`near_duplicates` component, with all columns."""
    return filter_by_verdicts(docs, near_duplicates(docs, **options))


def hamming_links(
    points: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segment_bits: int = SEGMENT_BITS,
    points_per_task: int = POINTS_PER_TASK,
) -> DataFrame:
    """Return edges ``a, b`` between distinct ``bits`` values.

    The edges give the same connected components as linking every pair within ``max_distance``.
    Cells are hashed into buckets. A bucket larger than ``points_per_task`` is split into shards,
    and each pair of shards is compared in a separate task.
    """
    n_points = points.count()
    grids = Grids.fitted(n_points, max_distance, segment_bits)
    n_buckets = bucket_count(points, n_points * len(grids), points_per_task)
    bucketed = points.select("bits", *grids.bundle_codes())
    bucketed = bucketed.select("bits", F.explode(grids.cells()).alias("cell"))
    bucketed = bucketed.withColumn("bucket", F.pmod("cell", F.lit(n_buckets)))
    sharded = assign_shards(
        bucketed, find_skewed_buckets(bucketed, points_per_task), "bits"
    )
    tiled = sharded.withColumn("other", explode_shards()).selectExpr(
        "bits",
        "cell",
        "bucket",
        "least(shard, other) * n_shards + greatest(shard, other) AS tile",
    )
    edges = tiled.groupBy("bucket", "tile").applyInArrow(
        lambda tile: _link_within_cells(tile, grids), "a bigint, b bigint"
    )
    return edges.distinct()


@dataclass(frozen=True)
class Grids:
    """Blocking grids over the bit-count space, one per combination of ignored bundles."""

    max_distance: int
    segment_bits: int
    n_bundles: int

    @classmethod
    def fitted(cls, n_points: int, max_distance: int, segment_bits: int) -> "Grids":
        """Choose the fewest grids that keep cells sparse. The count does not affect recall."""
        n_axes = 64 // segment_bits
        if 64 % segment_bits or not 0 <= max_distance < n_axes:
            raise ValueError(
                "segments must divide 64 bits and outnumber the largest distance"
            )
        p_same_count = math.comb(2 * segment_bits, segment_bits) / 4**segment_bits
        for n_bundles in range(min(max_distance + 3, n_axes), n_axes + 1):
            p_same_cell = p_same_count ** (n_axes * (1 - max_distance / n_bundles))
            if n_points * p_same_cell <= POINTS_PER_CELL:
                break
        return cls(max_distance, segment_bits, n_bundles)

    def __len__(self) -> int:
        return math.comb(self.n_bundles, self.max_distance)

    def bundle_codes(self) -> list[Column]:
        """Return one column per bundle that hashes the bit counts on its axes."""
        mask = (1 << self.segment_bits) - 1
        shifts = range(0, 64, self.segment_bits)
        counts = [f"bit_count(shiftright(bits, {shift}) & {mask})" for shift in shifts]
        return [
            F.expr(f"xxhash64({', '.join(counts[n :: self.n_bundles])}) AS bundle_{n}")
            for n in range(self.n_bundles)
        ]

    def cells(self) -> Column:
        """Return an array of a point's cell IDs, one per grid, from its :meth:`bundle_codes`."""
        bundle_cols = [f"bundle_{n}" for n in range(self.n_bundles)]
        grid_keys = combinations(bundle_cols, self.n_bundles - self.max_distance)
        return F.array(
            *(F.xxhash64(F.lit(grid), *cols) for grid, cols in enumerate(grid_keys))
        )

    def embed(self, bits: np.ndarray) -> np.ndarray:
        """Return per-segment bit counts, one row per unsigned fingerprint."""
        mask = np.uint64((1 << self.segment_bits) - 1)
        shifts = np.arange(0, 64, self.segment_bits, dtype=np.uint64)
        return np.column_stack(
            [np.bitwise_count(bits >> n & mask) for n in shifts]
        ).view(np.int8)


def _fingerprint_batches(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for chunk in rechunk_batches(batches):
        texts = chunk["text"].cast(pa.binary()).to_pylist()
        bits = pa.array(
            [fingerprint(text, shingle_words) for text in texts], pa.int64()
        )
        yield chunk.drop_columns("text").append_column("bits", bits)


def _link_within_cells(tile: pa.Table, grids: Grids) -> pa.Table:
    cells = tile["cell"].to_numpy()
    order = cells.argsort()
    cells = cells[order]
    same_as_next = np.append(cells[1:] == cells[:-1], False)
    shares_cell = same_as_next | np.roll(same_as_next, 1)
    cells = cells[shares_cell]
    bits, point_idx = np.unique(
        tile["bits"].to_numpy()[order[shares_cell]], return_inverse=True
    )
    unsigned = bits.view(np.uint64)
    counts = grids.embed(unsigned)
    roots = np.arange(len(bits))
    for row_pairs in range_pairs(
        np.arange(len(cells)) + 1, cells.searchsorted(cells, "right")
    ):
        pairs = point_idx[np.stack(row_pairs)]
        pairs = pairs[:, roots[pairs[0]] != roots[pairs[1]]]
        manhattan = np.abs(counts[pairs[0]] - counts[pairs[1]]).sum(
            axis=1, dtype=np.int8
        )
        pairs = pairs[:, manhattan <= grids.max_distance]
        hamming = np.bitwise_count(unsigned[pairs[0]] ^ unsigned[pairs[1]])
        roots = union_edges(roots, pairs[:, hamming <= grids.max_distance])
    is_non_root = roots != np.arange(len(bits))
    return pa.table({"a": bits[is_non_root], "b": bits[roots[is_non_root]]})
