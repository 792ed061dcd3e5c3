"""The output folder through which the stages of an audit exchange data."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from meterproof.sources import reports
from meterproof.sources.logs import VerdictLogs
from meterproof.sources.scratch import resolve_output_folder
from meterproof.sources.stored import Partitioning, StoredTable


class Workspace:
    """An output folder: ``out_dir`` if set, otherwise a new folder in the checkpoint directory."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.path = resolve_output_folder(spark, out_dir)

    def table(
        self, name: str, schema: str, partitioning: Partitioning | None = None
    ) -> StoredTable:
        """Return a handle to a Parquet table in this workspace."""
        return StoredTable(self.spark, f"{self.path}/{name}", schema, partitioning)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table with the DataFrame and read it back."""
        table = self.table(name, df.schema.toNullable().toDDL())
        table.replace(df)
        return table.read()

    @cached_property
    def snapshot(self) -> reports.Report:
        return reports.Report(
            self.spark, f"{self.path}/snapshot", reports.SNAPSHOT_LAYOUT
        )

    @cached_property
    def logs(self) -> VerdictLogs:
        return VerdictLogs(self.spark, f"{self.path}/logs")

    @cached_property
    def results(self) -> reports.Report:
        return reports.Report(
            self.spark, f"{self.path}/results", reports.RESULTS_LAYOUT
        )

    @cached_property
    def worklist(self) -> reports.Report:
        return reports.Report(
            self.spark, f"{self.path}/worklist", reports.WORKLIST_LAYOUT
        )
