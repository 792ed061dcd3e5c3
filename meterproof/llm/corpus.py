"""Read and sample corpus tables, and join documents to their verdicts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterproof.sources.tables import table_path

WHITE_SPACE = " \t\n\v\f\r"
OVERSAMPLE_MARGIN = 64


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit("")).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's columns."""
    return docs.select(F.col("doc_id").cast("bigint"), text_or_empty())


def text_tag() -> Column:
    """Hash the text to distinguish documents with a duplicate or null ``doc_id``."""
    return F.xxhash64(text_or_empty()).alias("text_tag")


def bounded_sample(
    df: DataFrame, n_rows: int, size: int, key: str, seed: int = 0
) -> DataFrame:
    """Sample at most ``size`` of a table's ``n_rows`` rows, ordered by a hash of their unique key.

    A map-side filter keeps only about ``2 * size`` rows, so the final sort stays small.
    """
    bucket = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(max(n_rows, 1)))
    return (
        df.filter(bucket < 2 * size + OVERSAMPLE_MARGIN)
        .orderBy(bucket, key)
        .limit(size)
    )


def filter_by_verdicts(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, marked as kept in ``doc_id, text_tag, kept`` verdicts.

    Rows are deduplicated by id and text. Duplicates are pruned on the map side and the join reuses
    the window's partitioning, so the texts are shuffled only once.
    """
    kept_keys = (
        verdicts.filter("kept").select(_document_join_key(F.col("text_tag"))).distinct()
    )
    keyed = docs.select(_document_join_key(text_tag()), F.struct("*").alias("row"))
    row_num = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return (
        keyed.withColumn("nth", row_num)
        .filter("nth = 1")
        .join(kept_keys, "key")
        .select("row.*")
    )


def _document_join_key(text_hash: Column) -> Column:
    """Build a join key with the same type on both sides; a nullability cast would add a shuffle."""
    return (
        F.struct("doc_id", text_hash)
        .cast("struct<doc_id:bigint, text_tag:bigint>")
        .alias("key")
    )
