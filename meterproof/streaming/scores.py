"""Streaming tables that compare incoming nominations with reported consumption."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterproof.functions.dates import in_window_months
from meterproof.operators import merges, scoring, series
from meterproof.plans.data import AuditData
from meterproof.sources.scratch import materialize, staged
from meterproof.sources.stored import Batch, Partitioning
from meterproof.sources.tables import SCHEMAS
from meterproof.sources.workspace import Workspace
from meterproof.streaming.feeds import ChangeLog, StreamingTable


def _aggregate_plant_months(data: AuditData, flows_df: DataFrame) -> DataFrame:
    return scoring.sum_across_locations(data.for_batch(flows_df).volumes)


class StreamingVerdicts(StreamingTable):
    """Score and verdict per plant, based on the nominations received so far.

    Each micro-batch is merged into the stored totals for the months it covers, and the affected
    plants are rescored. Each table tracks its committed batches independently, so a failure
    between the two writes is safe to retry.
    """

    name = "live_verdicts"

    def __init__(self, data: AuditData, workspace: Workspace):
        super().__init__(data, workspace)
        totals_schema = "plant_code bigint, month date, measured bigint"
        self.totals = self._table("totals", totals_schema, Partitioning("month"))
        verdicts_schema = "plant_code bigint, n_months bigint, r2 double, verdict string, reason string"
        changelog_table = self._table("verdicts", f"{verdicts_schema}, batch bigint")
        self.verdicts = ChangeLog(changelog_table, merges.latest("plant_code", "batch"))

    @cached_property
    def _reported(self) -> DataFrame:
        """Reported consumption, parsed once and reused across micro-batches."""
        return materialize(self.data.reported)

    def take(self, batch_df: DataFrame, batch: Batch) -> None:
        with staged(_aggregate_plant_months(self.data, batch_df)) as updates_df:
            affected_partitions = self.totals.partitioning.touched_by(updates_df)
            self.totals.merge(
                updates_df,
                merges.adding("plant_code", "month"),
                batch,
                affected_partitions,
            )
            affected_plants_df = updates_df.select("plant_code").distinct()
            verdicts_df = scoring.compute_plant_verdicts(
                self.totals.read().join(affected_plants_df, "plant_code", "left_semi"),
                self._reported.join(affected_plants_df, "plant_code", "left_semi"),
                self.data.settings.threshold,
            )
            self.verdicts.apply(
                verdicts_df.withColumn("batch", F.lit(batch.number)), batch
            )

    def read(self) -> DataFrame:
        return self.verdicts.read().drop("batch")


class StreamingAlignment(StreamingTable):
    """Measured and reported values joined by plant and month, regardless of arrival order.

    The two feeds are unioned into one stream so that the table has a single writer. A month with
    only one side of the join is retained indefinitely until the other side arrives.
    """

    name = "live_alignment"
    feeds = ("flows", "series_refetches")

    def __init__(self, data: AuditData, workspace: Workspace):
        super().__init__(data, workspace)
        schema = (
            "plant_code bigint, month date, measured bigint, "
            "report struct<fetched_at:timestamp_ntz, fetch_id:bigint, reported:double>"
        )
        self.months = self._table("months", schema, Partitioning("year", "year(month)"))
        self.set_aside = self._table(
            "unusable", f"{SCHEMAS['series_refetches']}, problem string"
        )

    def stack(self, *feeds: DataFrame) -> DataFrame:
        """Union the feeds into one stream whose rows hold either a ``flow`` or an ``answer`` struct."""
        flows_df, refetches_df = feeds
        responses_df = refetches_df.selectExpr("struct(*) AS answer")
        return flows_df.selectExpr("struct(*) AS flow").unionByName(
            responses_df, allowMissingColumns=True
        )

    def take(self, batch_df: DataFrame, batch: Batch) -> None:
        measured_df = _aggregate_plant_months(
            self.data, batch_df.filter("flow IS NOT NULL").select("flow.*")
        )
        responses_df = batch_df.filter("answer IS NOT NULL").select("answer.*")
        if not self.months.exists():
            initial_payloads_df = self.data.table("series_payloads")
            responses_df = responses_df.unionByName(
                initial_payloads_df, allowMissingColumns=True
            )
        with staged(
            series.clear_parsed_bodies(series.parse_payloads(responses_df))
        ) as parsed_df:
            self.set_aside.append(series.unusable(parsed_df), batch)
            reports_df = (
                series.extract_revisions(parsed_df)
                .filter(in_window_months("month", self.data.settings.window))
                .select(
                    "plant_code",
                    "month",
                    series.revision_precedence_struct().alias("report"),
                )
            )
            updates_df = measured_df.unionByName(reports_df, allowMissingColumns=True)
            self.months.merge(
                updates_df, merges.adding("plant_code", "month", report=F.max), batch
            )

    def read(self) -> DataFrame:
        matched_df = self.months.read().filter(
            "measured IS NOT NULL AND report IS NOT NULL"
        )
        return matched_df.select(
            "plant_code", "month", "report.reported", "report.fetch_id", "measured"
        )
