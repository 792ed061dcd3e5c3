"""Read input tables as streams and use them to update streaming tables."""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from meterproof.plans.data import AuditData
from meterproof.sources.folders import HadoopFolder
from meterproof.sources.stored import Batch, Partitioning, StoredTable
from meterproof.sources.tables import SCHEMAS
from meterproof.sources.workspace import Workspace

SPLITS_PER_BATCH = 4
FOLDERS_PER_COMPACTION = 8


def read_feed(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, using an input table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def backfill_feed(
    data: AuditData, name: str, workspace: Workspace, n_batches: int
) -> DataFrame:
    """Stream an input table so that its existing rows take about ``n_batches`` micro-batches.

    A single folder is streamed in place. A micro-batch cannot read part of a file, so a single-file
    table is first copied, once, into smaller files. So is a table that spans several folders.
    """
    paths, df = data.paths(name), data.table(name)
    if len(paths) != 1 or list(map(basename, df.inputFiles())) == [basename(paths[0])]:
        options = {
            "maxRecordsPerFile": str(df.count() // (n_batches * SPLITS_PER_BATCH) + 1)
        }
        copy_path = f"{workspace.path}/feeds/{name}"
        split_table = StoredTable(data.spark, copy_path, SCHEMAS[name], options=options)
        if not split_table.exists():
            split_table.replace(df)
        paths = split_table.live_paths()
        df = split_table.read()
    return read_feed(
        data.spark, paths[0], name, math.ceil(len(df.inputFiles()) / n_batches)
    )


@dataclass(frozen=True)
class ChangeLog:
    """A keyed, merge-on-read table: changes are appended and ``resolve`` derives the current rows.

    Each batch writes only its own changes. Compaction is tiered: every 8th batch compacts the last
    eight folders, every 64th compacts the last eight compacted folders, and so on. This keeps write
    amplification low, as each row is rewritten only a few times.
    """

    table: StoredTable
    resolve: Callable[[DataFrame], DataFrame]

    def apply(self, changes: DataFrame, batch: Batch) -> None:
        if self.table.has_taken(batch):
            return
        self.table.append(changes, batch)
        n_batches = batch.number + 1
        while n_batches % FOLDERS_PER_COMPACTION == 0:
            self.table.compact(self.resolve, FOLDERS_PER_COMPACTION)
            n_batches //= FOLDERS_PER_COMPACTION

    def read(self) -> DataFrame:
        return self.resolve(self.table.read())


class StreamingTable(ABC):
    """A result updated incrementally from a stream and stored in the workspace folder ``name``.

    The streaming checkpoint is stored next to the tables, and they must be kept together.
    """

    name: str
    feeds: tuple[str, ...] = ("flows",)

    def __init__(self, data: AuditData, workspace: Workspace):
        self.data = data
        self.workspace = workspace

    @abstractmethod
    def take(self, batch_df: DataFrame, batch: Batch) -> None:
        """Apply one micro-batch to the stored tables. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result for the batches processed so far."""

    def stack(self, *streams: DataFrame) -> DataFrame:
        """Combine one stream per entry in ``feeds`` into the single stream :meth:`take` expects."""
        (stream,) = streams
        return stream

    def follow(self, *streams: DataFrame) -> DataStreamWriter:
        """Return a writer that resumes from the checkpoint. Set a trigger on it and start it."""
        folder = HadoopFolder(self.data.spark, f"{self.workspace.path}/{self.name}")
        if folder.names() and not folder.exists("progress"):
            raise RuntimeError(
                f"{folder.path} has lost its progress, so batches would be skipped"
            )
        return (
            self.stack(*streams)
            .writeStream.foreachBatch(
                lambda df, batch_id: self.take(df, Batch("stream", batch_id))
            )
            .option("checkpointLocation", f"{folder.path}/progress")
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all data currently available in the streams and return the result."""
        self.follow(*streams).trigger(availableNow=True).start().awaitTermination()
        return self.read()

    def backfill(self, n_batches: int = 3) -> DataFrame:
        """Process all available data in the input tables named in ``feeds`` and return the result."""
        streams = (
            backfill_feed(self.data, name, self.workspace, n_batches)
            for name in self.feeds
        )
        return self.catch_up(*streams)

    def _table(
        self, table_name: str, schema: str, partitioning: Partitioning | None = None
    ) -> StoredTable:
        return self.workspace.table(f"{self.name}/{table_name}", schema, partitioning)
