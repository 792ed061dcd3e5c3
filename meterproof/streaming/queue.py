"""The analysts' review queue, updated incrementally from the verdict logs."""

from pyspark.sql import DataFrame

from meterproof.operators import ledger, merges, worklist
from meterproof.plans.data import AuditData
from meterproof.sources.stored import Batch
from meterproof.sources.tables import SCHEMAS
from meterproof.sources.workspace import Workspace
from meterproof.streaming.feeds import ChangeLog, StreamingTable


class ReviewQueue(StreamingTable):
    """Plants whose latest log line is not ``good``, each with its assigned analyst.

    A newer line upserts the plant's row, and a ``good`` line removes it from the queue. The ``good``
    line is kept as a tombstone so that a late-arriving older line cannot re-add the plant.
    """

    name = "review_queue"
    feeds = ("ledger_lines",)

    def __init__(self, data: AuditData, workspace: Workspace):
        super().__init__(data, workspace)
        schema = (
            "plant_code bigint, line_id bigint, r2_text string, status string, analyst string, "
            "date_attr date"
        )
        keep_latest = merges.latest("plant_code", "date_attr", "line_id")
        self.queue = ChangeLog(self._table("queue", schema), keep_latest)
        self.set_aside = self._table("invalid_lines", SCHEMAS["ledger_lines"])

    def take(self, batch_df: DataFrame, batch: Batch) -> None:
        self.set_aside.append(ledger.invalid_lines(batch_df), batch)
        results = self.queue.resolve(
            ledger.results(batch_df, self.data.settings.threshold)
        )
        self.queue.apply(worklist.worklist(results, self.data.owners), batch)

    def read(self) -> DataFrame:
        return self.queue.read().filter("status <> 'good'").drop("date_attr")
