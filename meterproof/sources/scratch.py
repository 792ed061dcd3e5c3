"""Intermediate tables in the shared checkpoint directory, where they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from meterproof.session import is_local
from meterproof.sources.folders import HadoopFolder, OwnFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary directory."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if root:
        return root
    if not is_local(context.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="meterproof-"))
    return context.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return ``out_dir`` if set, otherwise a unique path under the checkpoint directory."""
    return out_dir or f"{get_checkpoint_root(spark)}/meterproof-output-{uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> OwnFolder:
    """Create an empty folder in the checkpoint directory that is deleted on application exit."""
    folder = HadoopFolder(spark, get_checkpoint_root(spark)).claim(
        f"meterproof-scratch-{uuid4().hex}"
    )
    folder.remove_at_exit()
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so it can be reused without recomputation.

    This truncates the lineage like a checkpoint, and also gives the planner accurate size
    statistics and enables column pruning on each read.
    """
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files on exit, as long-running streams require."""
    folder = create_scratch_folder(rows.sparkSession)
    try:
        yield _write_and_read_back(rows, folder)
    finally:
        folder.remove()


def _write_and_read_back(rows: DataFrame, folder: OwnFolder) -> DataFrame:
    with _shuffle_cleanup_enabled(rows.sparkSession):
        rows.write.mode("append").parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a query ends; materialized output doesn't need them."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_value)
