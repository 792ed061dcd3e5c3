"""Joins, partitioning and row numbering that stay evenly distributed under data skew."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterproof.sources.scratch import materialize

HEAVY_TASK_BYTES = 16 * 1024 * 1024
SALTS_PER_TASK = 16


def get_size_in_bytes(table: DataFrame) -> int:
    """Return the size of a table's files. A source of unknown size is treated as very large."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(table: DataFrame) -> bool:
    """Whether a stored table is within the session's ``autoBroadcastJoinThreshold``."""
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    return get_size_in_bytes(table) <= threshold


def estimate_heavy_task_count(table: DataFrame) -> int:
    """Estimate the task count for work on a stored table that costs far more than the scan."""
    cores = table.sparkSession.sparkContext.defaultParallelism
    return max(cores, get_size_in_bytes(table) // HEAVY_TASK_BYTES)


def estimate_task_count(
    df: DataFrame, per_task: int, weight: Column | None = None
) -> int:
    """Estimate the task count that gives each task about ``per_task`` rows or units of ``weight``.

    Spark sizes tasks by compressed bytes, capped at the session's partition count. That is a poor
    proxy for the memory needed to sort narrow rows, or rows that have yet to be exploded.
    """
    total = df.count() if weight is None else df.agg(F.sum(weight)).first()[0] or 0
    return max(
        df.sparkSession.sparkContext.defaultParallelism, math.ceil(total / per_task)
    )


def repartition_if_small(table: DataFrame) -> DataFrame:
    """Repartition a table across all cores if it is too small for its scan to use them all."""
    cores = table.sparkSession.sparkContext.defaultParallelism
    return (
        table.repartition(cores) if estimate_heavy_task_count(table) == cores else table
    )


def deal_by_part(
    df: DataFrame,
    bucket: Column,
    bucket_sizes: DataFrame,
    row_hash: Column,
    per_task: int,
) -> DataFrame:
    """Repartition rows evenly so that each task gets only a few values of ``bucket``.

    ``bucket`` is a coarse key whose cardinality does not grow with row count, such as the month.
    ``bucket_sizes`` gives the ``n_rows`` of each bucket, keyed by ``part``. Ranges are derived from
    the cumulative counts, avoiding the sampling pass of ``repartitionByRange``. Inaccurate counts
    only make tasks uneven.

    ``row_hash`` positions a row within its bucket, so rows with the same bucket and hash are
    co-located. The partition ID is prepended as ``task``; grouping by it needs no further shuffle.
    """
    buckets = (
        bucket_sizes.groupBy("part")
        .agg(F.expr("sum(n_rows) AS n_rows"))
        .toArrow()
        .sort_by("part")
    )
    *offsets, total = accumulate(buckets["n_rows"].to_pylist(), initial=0)
    buckets = buckets.append_column("start", pa.array(offsets, pa.int64()))
    ranges = df.sparkSession.createDataFrame(buckets)
    n_tasks = estimate_task_count(ranges, per_task, ranges["n_rows"])
    position = ranges["start"] + F.pmod(row_hash, ranges["n_rows"])
    partition_id = (
        (position / max(1, math.ceil(total / n_tasks))).cast("int").alias("task")
    )
    joined = df.join(F.broadcast(ranges), bucket == ranges["part"], "left")
    return joined.select(partition_id, df["*"]).repartitionById(n_tasks, "task")


@dataclass(frozen=True)
class Lookup:
    """A chain of dimension tables to join to a fact table, each on a single key.

    Spark estimates the size of a join as the product of its inputs, so it may broadcast the facts
    rather than a joined dimension. Instead, a lookup is broadcast if and only if the stored table
    that bounds its row count is small. Otherwise the facts are shuffled once.
    """

    steps: tuple[tuple[DataFrame, str], ...]
    is_small: bool

    @classmethod
    def of(cls, dimension: DataFrame, key: str, bound: DataFrame) -> "Lookup":
        """Create a lookup of ``dimension``, which has no more rows than the stored table ``bound``."""
        return cls(((dimension, key),), can_broadcast(bound))

    def then(self, other: "Lookup") -> "Lookup":
        return Lookup(self.steps + other.steps, self.is_small and other.is_small)

    def narrowed(self, condition: Column) -> "Lookup":
        """Filter and materialize the joined dimensions, then recheck if they can be broadcast."""
        dimension, key = self._as_one_table("inner")
        filtered = materialize(dimension.filter(condition))
        return Lookup.of(filtered, key, bound=filtered)

    def matching(self, facts: DataFrame) -> DataFrame:
        """Drop unmatched facts with a broadcast semi join. A no-op if the lookup is too large."""
        dimension, key = self._as_one_table("inner")
        return (
            facts.join(F.broadcast(dimension), key, "left_semi")
            if self.is_small
            else facts
        )

    def join_totals(self, totals: DataFrame, how: str = "inner") -> DataFrame:
        """Inner or left join to facts that are already aggregated by the join key."""
        if self.is_small:
            for dimension, key in self.steps:
                totals = totals.join(F.broadcast(dimension), key, how)
            return totals
        dimension, key = self._as_one_table(how)
        return totals.join(dimension.hint("merge"), key, how)

    def join_rows(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Inner or left join to unaggregated facts, which may have hot keys."""
        if self.is_small:
            return self.join_totals(facts, how)
        return salted_join(facts, *self._as_one_table(how), how)

    def _as_one_table(self, how: str) -> tuple[DataFrame, str]:
        (joined, first_key), *rest = self.steps
        for dimension, key in rest:
            joined = joined.join(dimension, key, how)
        return joined, first_key


def skew_aware_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join facts that may have hot keys to a dimension table with few rows per key.

    The dimension is broadcast if its underlying files are small enough; otherwise the join is salted.
    """
    if can_broadcast(dimension):
        return facts.join(F.broadcast(dimension), _as_list(keys), how)
    return salted_join(facts, dimension, keys, how)


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys to balance facts across tasks.

    A key is hot if it has more rows than the average partition, so there are fewer hot keys than
    tasks. Each gets salts in proportion to its row count, and its dimension rows are replicated for
    every salt. The salt depends on a row's values and input split, so it is stable across task
    retries. Detecting hot keys takes a pass over the facts, so they should be materialized or cheap
    to recompute.
    """
    keys = _as_list(keys)
    n_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = F.xxhash64(
        *(F.col(name).cast(facts.schema[name].dataType) for name in keys)
    )
    counts = facts.groupBy(key_hash.alias("key")).count()
    skew_ratio = F.col("count") * n_partitions / counts.agg(F.sum("count")).scalar()
    hot_keys = dict(
        counts.select("key", skew_ratio.alias("shares")).filter("shares > 1").collect()
    )
    entries = [
        f"{key}L, {math.ceil(SALTS_PER_TASK * n_tasks)}"
        for key, n_tasks in hot_keys.items()
    ]
    salts_by_key = F.expr(f"map({', '.join(entries) or '0L, 1'})")
    n_salts = F.when(key_hash.isin(list(hot_keys)), salts_by_key[key_hash]).otherwise(1)
    hashable_cols = (name for name, dtype in facts.dtypes if "map<" not in dtype)
    salted = facts.withColumn(
        "_salt", F.pmod(F.hash(*hashable_cols, F.spark_partition_id()), n_salts)
    )
    replicated = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    ).hint("merge")
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _as_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def add_global_row_number(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Prepend a ``pos`` column holding the global 1-based row number in the given order.

    An unpartitioned window would sort everything in one task. Instead the rows are range
    partitioned, and each partition is offset by the row count of the preceding ones. A unique
    tiebreaker lets a large run of equal rows be split across partitions.
    """
    with_ids = materialize(df.withColumn("_tag", F.monotonically_increasing_id()))
    id_columns = {
        "_range": F.spark_partition_id(),
        "_tag": F.monotonically_increasing_id(),
    }
    ordered = materialize(with_ids.orderBy(*order_by, "_tag").withColumns(id_columns))
    partitions = sorted(
        ordered.groupBy("_range").agg(F.min("_tag"), F.count("*")).collect()
    )
    starts = accumulate((size for _, _, size in partitions), initial=1)
    offsets = [
        f"{index}, {start - min_id}L"
        for (index, min_id, _), start in zip(partitions, starts)
    ]
    pos = F.expr(f"_tag + map({', '.join(offsets) or '0, 0L'})[_range]")
    return ordered.select(pos.alias("pos"), *df.columns)
