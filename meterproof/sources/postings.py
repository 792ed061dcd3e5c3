"""Incremental reads of nominations, based on newly arrived files and posting time."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterproof.sources.stored import Batch, StoredTable
from meterproof.sources.tables import InputTables

FEED_NAME = "files"
LISTING_SCHEMA = (
    "file_path string, file_size bigint, file_modification_time timestamp, cutoff string, "
    "batch bigint"
)
_FILE_KEY_COLUMNS = ["file_path", "file_size", "file_modification_time"]


@dataclass(frozen=True)
class Increment:
    """Flows to add to a table or, if ``is_recount`` is set, all flows for a full refresh."""

    flows: DataFrame
    batch: Batch
    is_recount: bool


def get_next_increment(
    tables: InputTables,
    target: StoredTable,
    listings: StoredTable,
    cutoff: datetime | None,
) -> Increment | None:
    """Return the unprocessed flows posted before the cutoff, or None if nothing is new.

    Posting time does not indicate arrival time, so ``listings`` records each batch's input files
    and cutoff. The target table's last committed batch determines which listing is current. If a
    listed file has since been modified or deleted, the increment is a full refresh.
    """
    flows = tables.table("flows")
    last_batch = target.last_batch(FEED_NAME)
    previous = listings.read().filter(F.col("batch") == last_batch)
    (last_cutoff,) = previous.agg(F.max("cutoff")).first()
    new_cutoff = max(str(cutoff or datetime.max), last_cutoff or "")

    reader = tables.spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(tables.paths("flows")).select("_metadata.*")
    batch_columns = {"cutoff": F.lit(new_cutoff), "batch": F.lit(last_batch + 1)}
    current = files.select(_FILE_KEY_COLUMNS).withColumns(batch_columns)
    is_full_refresh = not previous.join(
        current, _FILE_KEY_COLUMNS, "left_anti"
    ).isEmpty()
    if last_cutoff and not is_full_refresh:
        new_paths = [
            row.file_path
            for row in current.join(previous, _FILE_KEY_COLUMNS, "left_anti").collect()
        ]
        if not new_paths and new_cutoff == last_cutoff:
            return None
        is_new = F.col("_metadata.file_path").isin(new_paths)
        flows = flows.filter(
            is_new
            if new_cutoff == last_cutoff
            else is_new | ~_posted_before(last_cutoff)
        )
    listings.replace(previous.unionByName(current))
    return Increment(
        flows.filter(_posted_before(new_cutoff)),
        Batch(FEED_NAME, last_batch + 1),
        is_full_refresh,
    )


def _posted_before(cutoff: str) -> Column:
    return F.expr(f"posted_at < TIMESTAMP_NTZ '{cutoff}'")
