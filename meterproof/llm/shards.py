"""Split skewed similarity search buckets into shards small enough for a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterproof.operators.skew import skew_aware_join
from meterproof.sources.scratch import materialize


def bucket_count(df: DataFrame, load: int, capacity: int) -> int:
    """Return enough buckets to use every core and keep each at most half full under a uniform load."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism, -(-2 * load // capacity)
    )


def find_skewed_buckets(
    df: DataFrame, capacity: int, load: Column | None = None
) -> DataFrame:
    """Return ``bucket, n_shards`` for buckets whose total ``load`` (default: row count) exceeds ``capacity``."""
    bucket_loads = df.groupBy("bucket").agg(
        F.sum(F.lit(1) if load is None else load).alias("load")
    )
    n_shards = F.ceil(F.col("load") / capacity).cast("int").alias("n_shards")
    return materialize(
        bucket_loads.filter(F.col("load") > capacity).select("bucket", n_shards)
    )


def assign_shards(
    df: DataFrame, skewed_buckets: DataFrame, *key_columns: str
) -> DataFrame:
    """Add the ``n_shards`` of each row's bucket and assign a ``shard`` by hashing ``key_columns``."""
    with_shard_counts = skew_aware_join(df, skewed_buckets, "bucket", "left").fillna(
        {"n_shards": 1}
    )
    return with_shard_counts.withColumn(
        "shard", F.pmod(F.hash(*key_columns), "n_shards")
    )


def explode_shards() -> Column:
    """Return an expression that replicates each row to every shard of its bucket."""
    return F.explode(F.sequence(F.lit(0), F.col("n_shards") - 1))
