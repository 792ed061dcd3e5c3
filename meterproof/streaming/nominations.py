"""Streaming tables built from the nominations feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterproof.operators import daily, flows, merges, quality
from meterproof.operators.skew import Lookup
from meterproof.plans.data import AuditData
from meterproof.sources.scratch import staged
from meterproof.sources.stored import Batch, Partitioning
from meterproof.sources.tables import SCHEMAS
from meterproof.sources.workspace import Workspace
from meterproof.streaming.feeds import ChangeLog, StreamingTable

MONTH_EXPR = "trunc(gas_day, 'month')"
POSTING_HOUR_EXPR = "date_trunc('hour', posted_at)"


def _summarize_postings(df: DataFrame) -> DataFrame:
    """Compute distinct roles and posting statistics in one pass by expanding each row into two.

    The result has one row per role, with no statistics. The remaining rows hold the posting count
    and time range per ``hour`` and month, with ``gas_day`` set to the first day of the month.
    """
    stack_expr = "stack(2, location_role_id, NULL, NULL, NULL, gas_day, posted_at)"
    time_keys = F.expr(f"{MONTH_EXPR} AS gas_day"), F.expr(
        f"{POSTING_HOUR_EXPR} AS hour"
    )
    return (
        df.selectExpr(f"{stack_expr} AS (location_role_id, gas_day, posted_at)")
        .groupBy("location_role_id", *time_keys)
        .agg(
            F.expr("count(gas_day) AS n_rows"),
            F.expr("min(posted_at) AS earliest"),
            F.expr("max(posted_at) AS latest"),
        )
    )


class FlowIntake(StreamingTable):
    """Deduplicated nominations. Rows without a gas day or a known location role are quarantined."""

    name = "flow_intake"

    def __init__(self, data: AuditData, workspace: Workspace):
        super().__init__(data, workspace)
        by_month = Partitioning(
            "month", MONTH_EXPR, order=("posted_at", "location_role_id")
        )
        self.landed = self._table("landed", SCHEMAS["flows"], by_month)
        self.quarantine = self._table(
            "quarantine", f"{SCHEMAS['flows']}, reason string"
        )

    def take(self, batch_df: DataFrame, batch: Batch) -> None:
        reason = F.expr(
            """CASE WHEN gas_day IS NULL THEN 'no_day'
                    WHEN location_role_id IS NULL OR is_unknown THEN 'unknown_location_role' END"""
        )
        with staged(_summarize_postings(batch_df)) as summary, staged(
            self._unknown_roles(summary)
        ) as unknown_roles:
            lookup = Lookup.of(unknown_roles, "location_role_id", bound=unknown_roles)
            flagged_df = lookup.join_rows(batch_df, "left").withColumn("reason", reason)
            self.quarantine.append(flagged_df.filter("reason IS NOT NULL"), batch)
            valid_df = flagged_df.filter("reason IS NULL").select(*batch_df.columns)
            self._land(valid_df, summary.filter("gas_day IS NOT NULL"), batch)

    def _land(self, valid_df: DataFrame, summary: DataFrame, batch: Batch) -> None:
        """Append the rows not already in the landed table, scanning that table only once."""
        month = F.expr(MONTH_EXPR)
        partition_sizes = summary.select(month.alias("part"), "n_rows")
        with staged(self._possible_repeats(summary)) as existing_df:
            self.landed.append(
                merges.unseen(existing_df, valid_df, month, partition_sizes),
                batch,
                gather=False,
            )

    def _unknown_roles(self, summary: DataFrame) -> DataFrame:
        """Return the batch's roles missing from ``location_roles``: usually few, at any scale."""
        known_roles = self.data.table("location_roles").selectExpr(
            "location_role_id", "true AS is_known"
        )
        batch_roles = summary.select("location_role_id").filter(
            "location_role_id IS NOT NULL"
        )
        roles = self.data.by_role(known_roles).join_totals(batch_roles, "left")
        return roles.filter("is_known IS NULL").selectExpr(
            "location_role_id", "true AS is_unknown"
        )

    def _possible_repeats(self, summary: DataFrame) -> DataFrame:
        """Return the landed rows in the batch's months and posting hours, pruning other files."""
        if not self.landed.exists():
            return self.landed.read()
        time_range = summary.selectExpr(
            "string(min(earliest))", "string(max(latest))"
        ).first()
        start, end = (
            F.lit(timestamp).cast("timestamp_ntz") for timestamp in time_range
        )
        months = self.landed.partitioning.touched_by(summary)
        landed_df = self.landed.read(months).filter(
            F.col("posted_at").between(start, end)
        )
        # Safe to broadcast: distinct hours are bounded by the time range, not the row count.
        hours = F.broadcast(summary.select("hour").distinct())
        return landed_df.join(hours, F.expr(f"{POSTING_HOUR_EXPR} = hour"), "left_semi")

    def read(self) -> DataFrame:
        return self.landed.read()


class StreamingSnapshot(StreamingTable):
    """The monthly snapshot, with the source row count for each total."""

    name = "live_snapshot"

    def __init__(self, data: AuditData, workspace: Workspace):
        super().__init__(data, workspace)
        schema = "month date, location_id bigint, plant_code bigint, measured bigint, n_rows bigint"
        self.snapshot = self._table("snapshot", schema, Partitioning("month"))

    def take(self, batch_df: DataFrame, batch: Batch) -> None:
        changes = flows.snapshot(self.data.for_batch(batch_df).attributed)
        self.snapshot.merge(changes, merges.adding(*flows.SNAPSHOT_KEY), batch)

    def read(self) -> DataFrame:
        return self.snapshot.read()


class LatePostings(StreamingTable):
    """Late nomination counts and maximum delay, by pipe and posting week."""

    name = "late_postings"

    def __init__(self, data: AuditData, workspace: Workspace):
        super().__init__(data, workspace)
        schema = "pipe_id bigint, week_start date, n_rows bigint, n_late bigint, max_delay int"
        self.weeks = self._table(
            "weeks", schema, Partitioning("year", "year(week_start)")
        )

    def take(self, batch_df: DataFrame, batch: Batch) -> None:
        changes = quality.late_postings(batch_df, self.data.sites("pipe_id"))
        self.weeks.merge(
            changes, merges.adding("pipe_id", "week_start", max_delay=F.max), batch
        )

    def read(self) -> DataFrame:
        return self.weeks.read()


class BurnSpells(StreamingTable):
    """Each plant's spells of consecutive days with a scheduled delivery."""

    name = "burn_spells"

    def __init__(self, data: AuditData, workspace: Workspace):
        super().__init__(data, workspace)
        schema = "plant_code bigint, first_day date, last_day date, volume bigint"
        self.spells = ChangeLog(self._table("spells", schema), daily.join_spells)

    def take(self, batch_df: DataFrame, batch: Batch) -> None:
        nominations = flows.within(batch_df, self.data.settings.window)
        self.spells.apply(
            daily.find_delivery_spells(nominations, self.data.meter_plants), batch
        )

    def read(self) -> DataFrame:
        n_days = daily.span_length_days()
        return self.spells.read().select(
            "plant_code", "first_day", "last_day", n_days, "volume"
        )
