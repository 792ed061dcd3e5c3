"""Remove near-duplicates of earlier lines in the corpus, using an exact set-similarity join.

Identical lines are first deduplicated by a 128-bit hash. The distinct lines are indexed by their
rarest words, and candidate pairs that pass the filters in :mod:`meterproof.llm.line_filters` are
verified on their word sets. One match is enough to remove a line, so the first pass generates only
one candidate per posting. Only lines left undecided are then compared with all their candidates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterproof.llm import line_filters as filters
from meterproof.llm.corpus import text_or_empty
from meterproof.llm.shards import (
    bucket_count,
    find_skewed_buckets,
    explode_shards,
    assign_shards,
)
from meterproof.operators.skew import skew_aware_join
from meterproof.sources.scratch import materialize, staged

THRESHOLD = 0.8
POSTINGS_PER_TASK = 500_000
MAX_FILTER_ROWS = 1 << 20
MAX_ID = 2**63 - 1

_LINE_KEY = ["doc_id", "mark"]


def remove_similar_lines(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    postings_per_task: int = POSTINGS_PER_TASK,
) -> DataFrame:
    """Remove near-duplicate lines and return ``doc_id, text, n_lines, n_removed`` for every row.

    Text is split into lines on line feeds, and into words on ASCII whitespace. A line is removed if
    the Jaccard similarity between its word set and that of any earlier line, kept or not, is at
    least ``threshold``. Lines are ordered by ``doc_id``, nulls last, and then by line number.

    Blank lines are always kept, and null text is treated as empty. Rows that share a ``doc_id`` are
    all returned, and their lines with the same line number do not remove each other. Other columns
    are ignored, and empty input produces an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    rational_threshold = Fraction(threshold).limit_denominator(1_000_000)
    original_id = F.col("doc_id").cast("bigint").alias("given_id")
    texts = docs.select(
        original_id, F.nvl(original_id, F.lit(MAX_ID)).alias("doc_id"), text_or_empty()
    )
    with staged(_distinct_lines(texts, rational_threshold)) as lines:
        duplicates = _SimilarityJoin.over(
            texts, lines, rational_threshold, postings_per_task
        ).later_matches()
        kept_lines = lines.join(duplicates, _LINE_KEY, "left_anti")
        kept_lines = materialize(
            kept_lines.groupBy("doc_id").agg(F.collect_list("mark").alias("kept"))
        )
    return _rebuild_texts(skew_aware_join(texts, kept_lines, "doc_id", "left"))


def _distinct_lines(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the profile of the first occurrence of each distinct line."""
    frequency_classes = texts.sparkSession.sparkContext.broadcast(
        _token_frequency_classes(texts)
    )
    profiles = texts.select("doc_id", "text").mapInArrow(
        lambda batches: filters.profile_lines(
            batches, frequency_classes.value, threshold
        ),
        filters.PROFILE_SCHEMA,
    )
    first_occurrence = F.min(F.struct(*_LINE_KEY, "size", "prefix", "bitmap")).alias(
        "first"
    )
    return profiles.groupBy("line_hash").agg(first_occurrence).select("first.*")


def _token_frequency_classes(texts: DataFrame) -> np.ndarray:
    """Return a log-scaled corpus frequency class for each token hash slot.

    The table has a fixed size. The join is exact under any token ordering; putting rare tokens
    first makes it fast.
    """

    def aggregate_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(filters.SLOTS_PER_ROW)
        for batch in batches:
            for counts in batch["counts"]:
                total += np.frombuffer(counts.as_buffer(), np.int64)
        classes = (5 * np.log2(1 + total)).astype(np.uint8)
        yield pa.record_batch({"row": batch["row"][:1], "classes": [classes.tobytes()]})

    counts = texts.select("text").mapInArrow(
        filters.count_slots, "row bigint, counts binary"
    )
    rows = counts.groupBy("row").applyInArrow(
        aggregate_counts, "row bigint, classes binary"
    )
    table = b"".join(classes for _, classes in sorted(materialize(rows).collect()))
    return np.frombuffer(table.ljust(filters.N_HASH_SLOTS, b"\0"), np.uint8)


@dataclass(frozen=True)
class _SimilarityJoin:
    """Similarity self-join over the distinct lines, with postings partitioned across tasks."""

    texts: DataFrame
    lines: DataFrame
    threshold: Fraction
    bucket_width: int
    crowded: DataFrame

    @classmethod
    def over(
        cls, texts: DataFrame, lines: DataFrame, threshold: Fraction, capacity: int
    ):
        tokens = lines.select(F.explode("prefix").alias("token"))
        bucket_width = max(
            filters.TOKEN_MASK // bucket_count(lines, tokens.count(), capacity), 1
        )
        skewed_buckets = find_skewed_buckets(
            tokens.selectExpr(f"int(token div {bucket_width}) AS bucket"), capacity
        )
        return cls(texts, lines, threshold, bucket_width, skewed_buckets)

    def later_matches(self) -> DataFrame:
        """Return ``doc_id, mark`` for each distinct line that is similar to an earlier line."""
        all_blocks = self._blocks(
            self.lines, np.ones(filters.N_HASH_SLOTS, bool), asks=True
        )
        candidates = self._candidates(all_blocks, exhaustive=False)
        matched = self._verified(candidates)

        numbered_lines = self.lines.withColumn("line_no", F.shiftright("mark", 32))
        undecided = numbered_lines.join(candidates, ["doc_id", "line_no"], "left_semi")
        undecided = materialize(undecided.join(matched, _LINE_KEY, "left_anti"))
        slots = undecided.select(F.explode("prefix").alias("token"))
        slots = (
            slots.select(F.col("token") % filters.N_HASH_SLOTS).distinct().toArrow()[0]
        )
        if not len(slots):
            return matched
        slot_mask = np.bincount(slots, minlength=filters.N_HASH_SLOTS) > 0
        probe_blocks = self._blocks(undecided, slot_mask, asks=True).withColumn(
            "shard", explode_shards()
        )
        blocks = probe_blocks.unionByName(
            self._blocks(self.lines, slot_mask, asks=False)
        )
        return matched.union(self._verified(self._candidates(blocks, exhaustive=True)))

    def _blocks(self, lines: DataFrame, slot_mask: np.ndarray, asks: bool) -> DataFrame:
        pack_args = (self.threshold, self.bucket_width, slot_mask)
        blocks = lines.mapInArrow(
            lambda batches: filters.pack_postings(batches, *pack_args),
            filters.BLOCK_SCHEMA,
        )
        return assign_shards(blocks, self.crowded, "postings").withColumn(
            "asks", F.lit(asks)
        )

    def _candidates(self, blocks: DataFrame, exhaustive: bool) -> DataFrame:
        threshold = self.threshold
        pairs = blocks.groupBy("bucket", "band", "shard").applyInArrow(
            lambda shard: filters.find_candidate_pairs(shard, threshold, exhaustive),
            filters.CANDIDATE_SCHEMA,
        )
        return materialize(pairs.distinct())

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the later line of each candidate pair that meets the Jaccard threshold."""
        pairs = candidates.filter("other_id IS NOT NULL")
        line_keys = pairs.select("doc_id", "line_no").union(
            pairs.select("other_id", "other_no")
        )
        line_tag = _line_tag(F.col("line"), F.col("line_no")).alias("mark")
        words = F.array_distinct(F.regexp_extract_all("line", F.lit(r"\S+"), 0)).alias(
            "words"
        )
        with staged(_lookup_lines(self.texts, line_keys)) as line_texts:
            later_lines = pairs.join(line_texts, ["doc_id", "line_no"])
            earlier_lines = line_texts.toDF("other_id", "other_no", "line")
            earlier_lines = earlier_lines.select(
                "other_id", "other_no", words.alias("other_words")
            )
            joined = skew_aware_join(
                later_lines, earlier_lines, ["other_id", "other_no"]
            ).select("*", words)
            overlap = F.size(F.array_intersect("words", "other_words")).cast("bigint")
            total_size = (F.size("words") + F.size("other_words")).cast("bigint")
            min_overlap_ratio = self.threshold / (1 + self.threshold)
            similar = joined.filter(
                overlap * min_overlap_ratio.denominator
                >= total_size * min_overlap_ratio.numerator
            )
            return materialize(similar.select("doc_id", line_tag).distinct())


def _lookup_lines(texts: DataFrame, line_keys: DataFrame) -> DataFrame:
    """Return ``doc_id, line_no, line`` for the given keys without shuffling the texts.

    The keys are hashed into a broadcast Bloom filter of at most ``MAX_FILTER_ROWS`` rows, so the
    result may include false positives.
    """
    key_hash = F.xxhash64("doc_id", "line_no")
    row = F.pmod(F.shiftright(key_hash, 6), F.lit(MAX_FILTER_ROWS))
    bit = F.pmod(key_hash, F.lit(64))
    position_cols = {"row": row, "bit": bit.cast("int")}
    bloom_filter = (
        line_keys.withColumns(position_cols)
        .groupBy("row")
        .agg(F.expr("bit_or(shiftleft(1L, bit)) bits"))
    )
    lines = texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    filtered = (
        lines.withColumns(position_cols)
        .join(F.broadcast(bloom_filter), "row")
        .filter("getbit(bits, bit) = 1")
    )
    return filtered.select(lines.columns).distinct()


def _line_tag(line: Column, line_no: Column) -> Column:
    return F.shiftleft(line_no.cast("bigint"), 32) + F.crc32(line)


def _rebuild_texts(texts: DataFrame) -> DataFrame:
    """Rebuild each text, dropping the non-blank lines whose tags are not in ``kept``."""
    unmatched_tags = F.array_except(
        F.transform("lines", _line_tag), F.coalesce("kept", F.array())
    )
    unmatched_indices = F.transform(
        unmatched_tags, lambda tag: F.shiftright(tag, 32).cast("int")
    )
    removed_indices = F.filter(
        unmatched_indices, lambda i: F.get("lines", i).rlike(r"\S")
    )
    kept_indices = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    return (
        texts.select("given_id", "kept", F.split("text", "\n").alias("lines"))
        .select("given_id", "lines", removed_indices.alias("gone"))
        .select(
            F.col("given_id").alias("doc_id"),
            F.array_join(
                F.transform(kept_indices, lambda i: F.get("lines", i)), "\n"
            ).alias("text"),
            F.size("lines").alias("n_lines"),
            F.size("gone").alias("n_removed"),
        )
    )
