"""Read and write the three CSV reports of an audit: snapshot, results and worklist."""

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterproof.functions.text import parse_id
from meterproof.sources.folders import HadoopFolder
from meterproof.sources.scratch import materialize
from meterproof.sources.stored import empty_dataframe

NOTE_FILE_NAME = "_NOTE"
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


@dataclass(frozen=True)
class CsvLayout:
    """A CSV header line and the corresponding internal column names and types, in order."""

    header: str
    columns: dict[str, str]
    is_sorted: bool = False
    has_line_breaks: bool = False

    @property
    def file_schema(self) -> str:
        fields = zip(self.header.split(","), self.columns.values(), strict=True)
        return ", ".join(f"`{name}` {data_type}" for name, data_type in fields)

    def titled(self, rows: DataFrame) -> DataFrame:
        """Select the columns in file order and rename them to match the CSV header."""
        return rows.select(*self.columns).toDF(*self.header.split(","))


# Header lines expected by downstream consumers of the three reports.
SNAPSHOT_HEADER = "month,location_id,plant_code,measured"
RESULTS_HEADER = "date_attr,plant_code,loc_id,R2,status"
WORKLIST_HEADER = (
    "Analyst,Pipeline,Location Name,Location ID / IDs,Facility Type,County,State,"
    "Assigned Plant Code,Assigned R2"
)

SNAPSHOT_LAYOUT = CsvLayout(
    SNAPSHOT_HEADER,
    {
        "month": "date",
        "location_id": "bigint",
        "plant_code": "bigint",
        "measured": "bigint",
    },
    is_sorted=True,
)
RESULTS_LAYOUT = CsvLayout(
    RESULTS_HEADER,
    {
        "date_attr": "date",
        "plant_code": "bigint",
        "loc_id": "string",
        "r2_text": "string",
        "status": "string",
    },
)
WORKLIST_LAYOUT = CsvLayout(
    WORKLIST_HEADER,
    {
        "analyst": "string",
        "pipe_id": "string",
        "location_name": "string",
        "loc_id": "string",
        "facility_id": "string",
        "county": "string",
        "state": "string",
        "plant_code": "bigint",
        "r2_text": "string",
    },
    has_line_breaks=True,
)


class Report:
    """A folder of plain CSV files that contains only the report's current rows across runs.

    New rows are written to a sibling staging folder and moved into place once complete. The
    replaced report is archived under ``earlier/<name>/<number>``. Quotes, line breaks and leading
    or trailing whitespace in values are preserved.
    """

    def __init__(self, spark: SparkSession, path: str, layout: CsvLayout):
        self.spark = spark
        self.path = path
        self.layout = layout
        self._options = CSV_OPTIONS | {"multiLine": str(layout.has_line_breaks)}
        parent, self._name = posixpath.split(path)
        self._parent = HadoopFolder(spark, parent)
        self._archive = f"earlier/{self._name}"

    def exists(self) -> bool:
        """Return whether the report exists, first rolling back any interrupted replace."""
        if not self._parent.exists(self._name) and (version := self._last_archived()):
            self._parent.move(f"{self._archive}/{version}", self._name)
        return self._parent.exists(self._name)

    def read(self) -> DataFrame:
        """Read the report. String columns are never null, so empty fields become empty strings."""
        schema = StructType.fromDDL(self.layout.file_schema)
        reader = self.spark.read.schema(schema).options(**self._options)
        df = (
            reader.csv(self.path)
            if self.exists()
            else empty_dataframe(self.spark, schema)
        )
        return df.toDF(*self.layout.columns).fillna("")

    def read_required(self) -> DataFrame:
        """Like :meth:`read`, but raise ``FileNotFoundError`` if the report was never written."""
        if not self.exists():
            raise FileNotFoundError(f"{self.path} has not been written yet")
        return self.read()

    def note(self) -> str | None:
        """Return the note stored with the current report, if any."""
        note_path = f"{self._name}/{NOTE_FILE_NAME}"
        return (
            self._parent.read_note(note_path)
            if self._parent.exists(note_path)
            else None
        )

    def replace(self, rows: DataFrame, note: str | None = None) -> None:
        with self._draft(
            rows if self.layout.is_sorted else rows.hint("rebalance")
        ) as staging_dir:
            if note:
                self._parent.write_note(f"{staging_dir}/{NOTE_FILE_NAME}", note)
            if self.exists():
                self._parent.move(
                    self._name, f"{self._archive}/{self._last_archived() + 1}"
                )
            self._parent.move(staging_dir, self._name)

    def append(self, rows: DataFrame) -> None:
        """Append rows as new files. A plant's rows share a file, so appends are atomic per plant."""
        if not self.exists():
            return self.replace(rows)
        with self._draft(rows.repartition("plant_code")) as staging_dir:
            for file_name in self._parent.names(staging_dir):
                if file_name.endswith(".csv"):
                    self._parent.move(
                        f"{staging_dir}/{file_name}", f"{self._name}/{file_name}"
                    )

    @contextmanager
    def _draft(self, rows: DataFrame) -> Iterator[str]:
        """Write rows as CSV to a staging folder, yield its relative path and delete it on exit."""
        name = f"_draft-{uuid4().hex}"
        folder = self._parent.claim(name)
        try:
            self.layout.titled(rows).write.options(**self._options).csv(
                f"{folder.path}/rows"
            )
            yield f"{name}/rows"
        finally:
            folder.remove()

    def _last_archived(self) -> int:
        return max(
            map(int, filter(str.isdigit, self._parent.names(self._archive))), default=0
        )


def read_external_results(
    spark: SparkSession, path: str
) -> tuple[DataFrame, DataFrame]:
    """Split an external results CSV into valid records and the ``record`` text of malformed ones.

    A record is valid if it has five fields and a plant code. Header lines are skipped wherever they
    appear.
    """
    fields = list(RESULTS_LAYOUT.columns)
    options = CSV_OPTIONS | {
        "header": "false",
        "mode": "PERMISSIVE",
        "multiLine": "true",
    }
    del options["lineSep"]
    reader = spark.read.schema(
        ", ".join(f"{name} string" for name in [*fields, "record"])
    )
    records = materialize(
        reader.options(**options).csv(path, columnNameOfCorruptRecord="record")
    )
    records = records.fillna("", fields)
    plant_code = parse_id(F.col("plant_code"))
    is_valid = F.isnull("record") & plant_code.isNotNull()
    results = records.filter(is_valid).select(
        plant_code.alias("plant_code"), "loc_id", "r2_text"
    )
    raw_record = F.coalesce("record", F.concat_ws(",", *fields)).alias("record")
    return results, records.filter(~is_valid & (raw_record != RESULTS_HEADER)).select(
        raw_record
    )
