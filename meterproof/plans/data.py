"""Audit input tables and the derived tables shared by most jobs."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from meterproof.matching.counties import (
    Counties,
    meter_series,
    plant_series,
    report_series,
)
from meterproof.operators import flows, ledger, mapping, scoring, series, worklist
from meterproof.operators.skew import Lookup
from meterproof.settings import STANDARD, Settings
from meterproof.sources.tables import InputTables
from meterproof.sources.workspace import Workspace


class AuditData(InputTables):
    """Lazy DataFrames over the tables in ``data_dir``. Nothing is read until a job runs an action.

    Any input can be overridden with a DataFrame from another source, such as a database or a
    streaming micro-batch: ``AuditData(spark, data_dir, flows=batch)``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings = STANDARD,
        **tables: DataFrame,
    ):
        super().__init__(spark, data_dir, **tables)
        self.settings = settings

    def replacing(self, **tables: DataFrame) -> "AuditData":
        """Return a copy with the given input tables overridden."""
        return AuditData(
            self.spark, self.data_dir, self.settings, **(self.given | tables)
        )

    def with_logs(self, out_dir: str | None) -> "AuditData":
        """Return this data with ``ledger_lines`` extended by the logs in ``out_dir``, if any."""
        if not out_dir or not (logs := Workspace(self.spark, out_dir).logs).exists():
            return self
        previous_lines = (
            self.table("ledger_lines") if self.has_table("ledger_lines") else None
        )
        return self.replacing(ledger_lines=logs.numbered(previous_lines))

    def for_batch(self, batch_flows: DataFrame) -> "AuditData":
        """Return a copy with different flows, reusing the role-to-plant lookup across batches."""
        batch_data = self.replacing(flows=batch_flows)
        batch_data.meter_plants = self.meter_plants
        return batch_data

    def snapshot_lines(self, csv_path: str | None = None) -> DataFrame:
        """Read a delivered snapshot's lines from text files (no line IDs) or the input table."""
        if csv_path is None:
            return self.table("snapshot_lines")
        lines = self.spark.read.text(csv_path)
        return lines.selectExpr("bigint(NULL) AS line_id", "value AS csv_line")

    def by_location(self, df: DataFrame) -> Lookup:
        """Build a lookup from a DataFrame with at most one row per known ``location_id``."""
        return Lookup.of(df, "location_id", bound=self.table("locations"))

    def by_role(self, df: DataFrame) -> Lookup:
        """Build a lookup from a DataFrame with at most one row per ``location_role_id``."""
        return Lookup.of(df, "location_role_id", bound=self.table("location_roles"))

    def by_mapped_location(self, df: DataFrame) -> Lookup:
        """Build a lookup from a DataFrame whose rows each represent one or more mapping rows."""
        return Lookup.of(df, "location_id", bound=self.table("location_plants"))

    def sites(self, *columns: str) -> Lookup:
        """Build a lookup from a role to the given columns of its location."""
        roles = self.table("location_roles")
        locations = self.table("locations")
        return self.by_role(mapping.get_meter_locations(roles, locations, *columns))

    @cached_property
    def meters(self) -> Lookup:
        """Lookup from a role to its location and flow sign."""
        tables = (
            self.table(name) for name in ("location_roles", "locations", "flow_roles")
        )
        return self.by_role(mapping.get_meter_signs(*tables))

    @cached_property
    def meter_plants(self) -> Lookup:
        """Lookup from a role to its location, flow sign and plant code, once per mapping row."""
        return self.meters.then(self.by_mapped_location(self.pairs))

    @cached_property
    def pairs(self) -> DataFrame:
        """The mapping rows as ``location_id, plant_code``."""
        return mapping.get_location_plant_pairs(
            self.table("location_plants"), self.table("plants")
        )

    @cached_property
    def links(self) -> DataFrame:
        """The deduplicated mapping, excluding null plant codes."""
        return mapping.deduplicate_links(self.pairs)

    @cached_property
    def findings(self) -> DataFrame:
        """Every mapping link with its analyst review findings."""
        tables = (
            self.table(name) for name in ("location_plants", "plants", "review_checks")
        )
        return mapping.get_link_findings(*tables)

    @cached_property
    def window_flows(self) -> DataFrame:
        return flows.within(self.table("flows"), self.settings.window)

    @cached_property
    def role_months(self) -> DataFrame:
        return flows.role_months(self.window_flows)

    @cached_property
    def location_months(self) -> DataFrame:
        return flows.location_months(self.role_months, self.meters)

    @cached_property
    def location_volumes(self) -> DataFrame:
        """``location_id, month, measured`` before aggregating across each location's roles."""
        role_totals = self.meters.join_totals(self.role_months)
        return role_totals.select(
            "location_id", "month", flows.apply_flow_sign("total").alias("measured")
        )

    @cached_property
    def metered_links(self) -> DataFrame:
        """The snapshot's location-plant pairs, including duplicates, without computing volumes."""
        roles = self.window_flows.select("location_role_id").distinct()
        return self.meter_plants.join_totals(roles).select("location_id", "plant_code")

    @cached_property
    def attributed(self) -> DataFrame:
        """Monthly totals of each role, once per mapping row of its location."""
        return self.meter_plants.join_totals(self.role_months)

    @cached_property
    def signed_flows(self) -> DataFrame:
        return flows.build_signed_flows(self.window_flows, self.meter_plants)

    @cached_property
    def volumes(self) -> DataFrame:
        """The snapshot before aggregation by key. Saves a shuffle for jobs that sum it further."""
        return self.attributed.select(
            *flows.SNAPSHOT_KEY, flows.apply_flow_sign("total").alias("measured")
        )

    @cached_property
    def snapshot(self) -> DataFrame:
        return flows.snapshot(self.attributed).drop("n_rows")

    @cached_property
    def measured_snapshot(self) -> DataFrame:
        """Snapshot rows with no nulls. The explicit predicates let two consumers share one scan."""
        return self.snapshot.filter(
            " AND ".join(f"{c} IS NOT NULL" for c in self.snapshot.columns)
        )

    @cached_property
    def payloads(self) -> DataFrame:
        """The service's initial responses, parsed and validated."""
        return series.parse_payloads(self.table("series_payloads"))

    @cached_property
    def all_answers(self) -> DataFrame:
        """All responses, parsed and validated. Initial responses have a null ``fetch_id``."""
        initial = self.table("series_payloads")
        refetches = self.table("series_refetches")
        return series.parse_payloads(
            refetches.unionByName(initial, allowMissingColumns=True)
        )

    @cached_property
    def reported_ever(self) -> DataFrame:
        """All monthly data points from the valid initial responses."""
        return series.explode_reported_series(self.payloads)

    @cached_property
    def reported(self) -> DataFrame:
        """The subset of ``reported_ever`` needed for comparison with flows in the audit window."""
        return series.explode_reported_series(
            self.payloads, window=self.settings.window
        )

    @cached_property
    def revised(self) -> DataFrame:
        """Like ``reported_ever``, but with the latest value for each month across all responses."""
        initial = self.table("series_payloads")
        refetches = self.table("series_refetches")
        n_tasks = series.estimate_revision_tasks(initial, refetches)
        return series.latest_revisions(
            series.extract_revisions(self.all_answers), n_tasks=n_tasks
        )

    @cached_property
    def aligned(self) -> DataFrame:
        """``plant_code, month, reported, measured`` for the months present in both series."""
        return scoring.align_monthly_series(self.volumes, self.reported).drop(
            "n_locations"
        )

    @cached_property
    def scored_months(self) -> DataFrame:
        return scoring.scored_months(self.aligned)

    @cached_property
    def verdicts(self) -> DataFrame:
        """``plant_code, n_months, r2, verdict, reason`` for every plant with flows."""
        return scoring.compute_plant_verdicts(
            self.volumes, self.reported, self.settings.threshold
        )

    def live_verdicts(self, *extra_aggs: Column) -> DataFrame:
        """Compute verdicts for all mapped plants, even without flows, on scheduled volume only."""
        scheduled = self.attributed.withColumn(
            "measured", flows.apply_flow_sign("scheduled")
        )
        volumes = scoring.with_idle_plants(scheduled, self.pairs)
        return scoring.compute_plant_verdicts(
            volumes, self.reported, self.settings.threshold, *extra_aggs
        )

    @cached_property
    def scores(self) -> DataFrame:
        """The verdicts with each plant's location list."""
        return scoring.score_plants(
            self.volumes, self.reported, self.settings.threshold
        )

    @cached_property
    def counties(self) -> Counties:
        """Plants and meters with their time series, for candidate searches by county."""
        window = self.settings.window
        monthly_series = scoring.outer_join_monthly_series(self.volumes, self.reported)
        return Counties(
            plant_series(monthly_series, window, self.settings.threshold),
            report_series(self.reported, window),
            meter_series(self.location_months, window),
            self.links,
            self.table("locations"),
            window,
        )

    @cached_property
    def results(self) -> DataFrame:
        """The valid log lines from previous audits, with their status."""
        return ledger.results(self.table("ledger_lines"), self.settings.threshold)

    @cached_property
    def current_verdicts(self) -> DataFrame:
        return ledger.current_verdicts(self.table("ledger_lines"))

    @cached_property
    def owners(self) -> DataFrame:
        return worklist.location_owners(
            self.table("locations"),
            self.table("pipe_attributes"),
            self.settings.analysts,
        )

    @cached_property
    def worklist(self) -> DataFrame:
        """The results of previous audits with their assigned analysts."""
        return worklist.worklist(self.results, self.owners)
