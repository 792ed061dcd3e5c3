"""Versioned output tables with atomic commits.

Spark's ``overwrite`` deletes the old data before writing the new data, and ``append`` can fail
partway through. Each change is therefore written to a new ``version=N`` folder and committed by
adding a ``_COMMIT`` manifest that lists the table's live folders. Earlier versions are not deleted,
so in-flight readers keep working and retention is left to the operator.

A table supports only one writer at a time.
"""

import json
from collections.abc import Callable, Collection, Iterable, Mapping
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterproof.sources.folders import HadoopFolder
from meterproof.sources.scratch import staged

COMMIT_FILE_NAME = "_COMMIT"
VERSION_PREFIX = "version="
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Partitioning:
    """A table's partition spec: either a column or a SQL expression over its columns.

    Rows within each file are sorted by the columns in ``order``.
    """

    name: str
    expression: str | None = None
    order: tuple[str, ...] = ()

    @classmethod
    def by_hash(cls, key: str, n_buckets: int = 8) -> "Partitioning":
        """Hash-partition by key. Bucket count sets merge granularity, not write parallelism."""
        return cls("bucket", f"pmod(xxhash64({key}), {n_buckets})")

    @property
    def value(self) -> Column:
        return F.expr(self.expression or self.name)

    def touched_by(self, rows: DataFrame) -> set[str]:
        """Return the folder names of the partitions that the rows belong to."""
        values = rows.select(self.value.cast("string")).distinct().collect()
        return {f"{self.name}={value or NULL_PARTITION}" for (value,) in values}


PLANT_PARTITIONING = Partitioning.by_hash("plant_code")


@dataclass(frozen=True)
class Commit:
    """The state of a table: its live folders and the last committed batch of each feed."""

    version: int = 0
    folders: list[str] = field(default_factory=list)
    progress: dict[str, int] = field(default_factory=dict)

    def within(self, partitions: Collection[str] | None) -> list[str]:
        """Return the live folders of the given partitions, or all live folders if None."""
        return [
            f
            for f in self.folders
            if partitions is None or f.split("/")[-1] in partitions
        ]


@dataclass(frozen=True)
class Batch:
    """Identifies a batch of a feed. Numbers increase monotonically, so tables can detect replays."""

    feed: str
    number: int


class StoredTable:
    """A versioned, file-based table with a declared schema. Reads as empty until first written."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partitioning: Partitioning | None = None,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.partitioning = partitioning
        self._format = file_format
        self._options = dict(options or {})
        self._folder = HadoopFolder(spark, path)
        self._own_commit: Commit | None = None

    def exists(self) -> bool:
        return self.last_commit().version > 0

    def last_commit(self) -> Commit:
        if self._wrote_last():
            return self._own_commit
        for version in reversed(self._versions()):
            commit_path = f"{VERSION_PREFIX}{version}/{COMMIT_FILE_NAME}"
            if self._folder.exists(commit_path):
                return Commit(**json.loads(self._folder.read_note(commit_path)))
        return Commit()

    def last_batch(self, feed: str) -> int:
        """Return the last committed batch number for a feed, or -1 if there is none."""
        return self.last_commit().progress.get(feed, -1)

    def has_taken(self, batch: Batch) -> bool:
        return _is_batch_committed(self.last_commit(), batch)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later commits are not visible."""
        return self._scan(self.last_commit().within(partitions))

    def live_paths(self) -> list[str]:
        """Return the paths of the table's live folders, for use by external readers."""
        return [f"{self.path}/{folder}" for folder in self.last_commit().folders]

    def replace(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite the table and reset its batch progress to only the given batch, if any."""
        self._commit(self.last_commit(), rows, [], _advance_progress(Commit(), batch))

    def append(
        self, rows: DataFrame, batch: Batch | None = None, *, gather: bool = True
    ) -> None:
        """Append rows, unless their batch has already been committed.

        Pass ``gather=False`` to skip the rebalance if each task already covers few partitions.
        """
        base = self.last_commit()
        if not _is_batch_committed(base, batch):
            self._commit(
                base, rows, base.folders, _advance_progress(base, batch), gather
            )

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: Batch | None = None,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Rewrite the partitions affected by the changes as ``merge_fn(existing rows, changes)``.

        Other partitions are neither read nor written. An already committed batch is a no-op. Pass
        the affected ``partitions``, if known, to skip the scan that finds them.
        """
        base = self.last_commit()
        if _is_batch_committed(base, batch):
            return
        needs_scan = base.folders and self.partitioning and partitions is None
        with staged(changes) if needs_scan else nullcontext(changes) as changes:
            stale_folders = base.within(
                self.partitioning.touched_by(changes) if needs_scan else partitions
            )
            retained_folders = sorted(set(base.folders) - set(stale_folders))
            merged = merge_fn(self._scan(stale_folders), changes)
            self._commit(base, merged, retained_folders, _advance_progress(base, batch))

    def compact(
        self, reduce_fn: Callable[[DataFrame], DataFrame] | None = None, last_n: int = 0
    ) -> None:
        """Compact all live folders, or only the most recent ``last_n``, into one version.

        If given, ``reduce_fn`` is applied to their rows before writing. Batch progress is preserved.
        """
        base = self.last_commit()
        df = self._scan(base.folders[-last_n:])
        retained_folders = base.folders[:-last_n]
        self._commit(
            base, reduce_fn(df) if reduce_fn else df, retained_folders, base.progress
        )

    def superseded(self) -> list[str]:
        """Return the paths of earlier versions with no live data, for cleanup by a retention job."""
        commit = self.last_commit()
        live_dirs = {folder.split("/")[0] for folder in commit.folders}
        older_dirs = (
            f"{VERSION_PREFIX}{v}" for v in self._versions() if v < commit.version
        )
        return [f"{self.path}/{name}" for name in older_dirs if name not in live_dirs]

    def _wrote_last(self) -> bool:
        """Return whether this writer's commit is still the latest, so listing can be skipped."""
        commit = self._own_commit
        return commit is not None and not self._folder.exists(
            f"{VERSION_PREFIX}{commit.version + 1}"
        )

    def _versions(self) -> list[int]:
        names = (
            name for name in self._folder.names() if name.startswith(VERSION_PREFIX)
        )
        return sorted(int(name.removeprefix(VERSION_PREFIX)) for name in names)

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        reader = (
            self.spark.read.format(self._format)
            .schema(self.schema)
            .options(**self._options)
        )
        return (
            reader.option("basePath", self.path).load(paths).select(*self.schema.names)
        )

    def _commit(
        self,
        base: Commit,
        rows: DataFrame,
        retained_folders: list[str],
        progress: dict[str, int],
        gather: bool = True,
    ) -> None:
        versions = (
            [self._own_commit.version] if self._wrote_last() else self._versions()
        )
        version = max(versions, default=0) + 1
        version_dir = f"{VERSION_PREFIX}{version}"
        is_current = self.last_commit() == base
        pending_folder = self._folder.claim(version_dir)
        try:
            new_folders = self._write(rows, version_dir, gather)
            if not is_current or self._folder.exists(f"{VERSION_PREFIX}{version + 1}"):
                raise RuntimeError(
                    f"another writer changed {self.path} in the meantime"
                )
        except Exception:
            pending_folder.remove()
            raise
        commit = Commit(version, retained_folders + new_folders, progress)
        self._folder.write_note(
            f"{version_dir}/{COMMIT_FILE_NAME}", json.dumps(asdict(commit))
        )
        self._own_commit = commit

    def _write(self, rows: DataFrame, version_dir: str, gather: bool) -> list[str]:
        """Write rows to the new, empty version folder and return the folders that contain them."""
        rows = rows.to(self.schema)
        spec = self.partitioning
        if spec:
            rows = rows.withColumn(spec.name, spec.value)
            if gather:
                rows = rows.hint("rebalance", spec.name)
            if spec.order:
                rows = rows.sortWithinPartitions(spec.name, *spec.order)
        writer = rows.write.format(self._format).options(**self._options).mode("append")
        writer.save(
            f"{self.path}/{version_dir}", partitionBy=spec.name if spec else None
        )
        if not spec:
            return [version_dir]
        partitions = (
            name
            for name in self._folder.names(version_dir)
            if name.startswith(f"{spec.name}=")
        )
        return [f"{version_dir}/{partition}" for partition in partitions]


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def _is_batch_committed(commit: Commit, batch: Batch | None) -> bool:
    return batch is not None and batch.number <= commit.progress.get(batch.feed, -1)


def _advance_progress(commit: Commit, batch: Batch | None) -> dict[str, int]:
    return commit.progress | ({batch.feed: batch.number} if batch else {})
