"""Input tables and their declared schemas. Data is never loaded with an inferred schema."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from meterproof.sources.folders import HadoopFolder
from meterproof.sources.stored import StoredTable

SCHEMAS = {
    "flows": (
        "location_role_id bigint, gas_day date, scheduled bigint, no_notice bigint, "
        "posted_at timestamp_ntz"
    ),
    "location_roles": "location_role_id bigint, location_id bigint, role_id bigint",
    "flow_roles": "role_id bigint, role_name string, sign int",
    "locations": (
        "location_id bigint, pipe_id bigint, location_name string, facility_id bigint, "
        "county string, state string"
    ),
    "location_plants": "location_id bigint, plant_id bigint",
    "plants": "plant_id bigint, plant_code bigint",
    "pipe_attributes": "pipe_id bigint, attr_name string, attr_value string",
    "series_payloads": (
        "plant_code bigint, fetched_at timestamp_ntz, body string, fetch_error string"
    ),
    "series_refetches": (
        "fetch_id bigint, plant_code bigint, fetched_at timestamp_ntz, body string, "
        "fetch_error string"
    ),
    "ledger_lines": "line_id bigint, log_name string, log_line string",
    "snapshot_lines": "line_id bigint, csv_line string",
    "review_checks": (
        "check_id bigint, plant_code bigint, loc_id string, analyst string, assigned_on date, "
        "mapping_ok boolean"
    ),
}


class SchemaMismatch(ValueError):
    """Raised when an input table is missing or does not match its declared schema."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return InputTables(spark, data_dir).table(name)


class InputTables:
    """The input tables in a folder, any of which can be overridden with a DataFrame.

    A table is read from ``<name>.parquet`` (a file or a folder), falling back to the stored table
    ``<name>`` written there by an extraction, fetch or streaming job.
    """

    def __init__(self, spark: SparkSession, data_dir: str, **overrides: DataFrame):
        self.spark = spark
        self.data_dir = data_dir
        self.given = overrides
        self._tables = dict(overrides)
        self._folder = HadoopFolder(spark, data_dir)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._scan(name, self.spark.read.schema(SCHEMAS[name]))
        return self._tables[name]

    def has_table(self, name: str) -> bool:
        return name in self.given or self._find(name) is not None

    def paths(self, name: str) -> list[str]:
        """Return the paths of the file or folders that contain a table's data."""
        if (paths := self._find(name)) is None:
            raise FileNotFoundError(f"{self.data_dir} holds no table {name}")
        return paths

    def check(self, names: Iterable[str]) -> None:
        """Validate the tables against their declared schemas, raising one error for all mismatches.

        Reading with a declared schema silently fills missing columns with nulls, so this checks the
        schemas stored in the files.
        """
        if errors := [error for name in names for error in self._faults(name)]:
            raise SchemaMismatch("; ".join(errors))

    def _find(self, name: str) -> list[str] | None:
        if self._folder.exists(f"{name}.parquet"):
            return [table_path(self.data_dir, name)]
        stored_table = StoredTable(self.spark, f"{self.data_dir}/{name}", SCHEMAS[name])
        return stored_table.live_paths() if stored_table.exists() else None

    def _scan(self, name: str, reader: DataFrameReader) -> DataFrame:
        return reader.parquet(*self.paths(name))

    def _faults(self, name: str) -> list[str]:
        if not self.has_table(name):
            return [f"{name}: table is missing"]
        df = (
            self.given[name]
            if name in self.given
            else self._scan(name, self.spark.read)
        )
        actual = dict(df.dtypes)
        expected = {
            f.name: f.dataType.simpleString() for f in StructType.fromDDL(SCHEMAS[name])
        }
        return [
            f"{name}.{column}: should be {data_type}, is {actual.get(column, 'missing')}"
            for column, data_type in expected.items()
            if actual.get(column) != data_type
        ]
