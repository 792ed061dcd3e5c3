"""Read and write the three append-only text logs that record audit verdicts."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterproof.operators.skew import add_global_row_number
from meterproof.sources.folders import HadoopFolder
from meterproof.sources.stored import empty_dataframe


def _read_text(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Recursively read the text files at ``path``, returning ``value, file_path`` per line."""
    if not HadoopFolder(spark, path).exists():
        return empty_dataframe(
            spark, StructType.fromDDL("value string, file_path string")
        )
    lines = spark.read.text(path, lineSep=line_end, recursiveFileLookup=True)
    return lines.select("value", "_metadata.file_path")


def read_log_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read ``log_name, log_line`` from each log's file or directory; a missing log is empty."""
    logs = []
    for name, path in paths.items():
        lines = _read_text(spark, path)
        logs.append(
            lines.select(
                F.lit(name).alias("log_name"), F.col("value").alias("log_line")
            )
        )
    return reduce(DataFrame.unionByName, logs)


class VerdictLogs:
    """Text logs partitioned by ``log_name``: ``confirmed``, ``issue`` or ``undefined``.

    Each append writes a new ``append=N`` partition and never touches existing files. Spark only
    commits complete files, so an interrupted run may write some lines but never a partial line.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._folder = HadoopFolder(spark, path)

    def exists(self) -> bool:
        return self._folder.exists()

    def read(self) -> DataFrame:
        """Return ``log_name, log_line`` for every stored line, including blank lines."""
        return self._scan().drop("append")

    def appended(self) -> DataFrame:
        """Like :meth:`read`, but exclude the historical lines used to seed the logs."""
        return self._scan().filter("append > 0").drop("append")

    def numbered(self, history: DataFrame | None = None) -> DataFrame:
        """Return ``line_id, log_name, log_line``, with ids increasing in append order.

        Lines in ``history`` keep their original ids, and the remaining lines are numbered after
        them. Ids are stable across appends.
        """
        stored = self._scan()
        if history is None:
            history = stored.selectExpr("0L AS line_id", "log_name", "log_line").limit(
                0
            )
        (max_id,) = history.agg(F.max("line_id")).first()
        new_lines = stored.exceptAll(history.select("log_name", "log_line", F.lit(0)))
        new_lines = add_global_row_number(new_lines, ["append", "log_name", "log_line"])
        line_id = F.col("pos") + (max_id or 0)
        return history.unionByName(
            new_lines.select(line_id.alias("line_id"), "log_name", "log_line")
        )

    def append(self, lines: DataFrame) -> None:
        """Append each ``log_line`` to the log identified by ``log_name``."""
        log_dirs = (log for log in self._folder.names() if log.startswith("log_name="))
        append_ids = (
            entry.partition("append=")[2]
            for log in log_dirs
            for entry in self._folder.names(log)
        )
        self._write(lines, max(map(int, filter(None, append_ids)), default=0) + 1)

    def start_from(self, history: DataFrame) -> None:
        """Seed the logs with the lines from previous audits, unless already seeded.

        After an interrupted attempt, a retry writes only the missing lines.
        """
        if self._folder.exists("_STARTED"):
            return
        lines = history.select("log_name", "log_line")
        self._write(lines.exceptAll(self.read()) if self.exists() else lines, 0)
        self._folder.write_note("_STARTED", "")

    def _write(self, lines: DataFrame, append_id: int) -> None:
        rows = lines.select("log_name", F.lit(append_id).alias("append"), "log_line")
        rows.write.partitionBy("log_name", "append").mode("append").text(self.path)

    def _scan(self) -> DataFrame:
        path_pattern = r"/log_name=([^/]+)(?:/append=(\d+))?/[^/]+$"
        log_name, append_id = (
            F.regexp_extract("file_path", path_pattern, group) for group in (1, 2)
        )
        return _read_text(self.spark, self.path, line_end="\n").select(
            log_name.alias("log_name"),
            F.col("value").alias("log_line"),
            F.zeroifnull(append_id.try_cast("int")).alias("append"),
        )
