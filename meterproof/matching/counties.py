"""Plant and meter time series by county, used as input to the matching searches."""

from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterproof.functions.stats import ISSUE
from meterproof.matching.vectors import collect_series
from meterproof.operators import scoring
from meterproof.operators.skew import skew_aware_join
from meterproof.settings import DateWindow
from meterproof.sources.scratch import materialize


def plant_series(
    plant_months: DataFrame, window: DateWindow, threshold: float
) -> DataFrame:
    """Return ``plant_code, verdict, reported, measured``, with both monthly series per plant.

    ``plant_months`` is the output of ``scoring.outer_join_monthly_series``.
    """
    return (
        plant_months.groupBy("plant_code")
        .agg(
            *scoring.outcome(threshold),
            collect_series("reported", window).alias("reported"),
            collect_series("measured", window).alias("measured"),
        )
        .select("plant_code", "verdict", "reported", "measured")
    )


def report_series(reported: DataFrame, window: DateWindow) -> DataFrame:
    """Return ``plant_code, reported`` for every plant with a usable reported value."""
    return reported.groupBy("plant_code").agg(
        collect_series("reported", window).alias("reported")
    )


def meter_series(location_months: DataFrame, window: DateWindow) -> DataFrame:
    """Return ``location_id, series`` for every location with flows."""
    series = collect_series("measured", window).alias("series")
    return location_months.groupBy("location_id").agg(series)


@dataclass(frozen=True)
class Counties:
    """Input tables for county-level searches. A location's ``area`` is its exact state and county.

    Attributes:
        plants: The output of :func:`plant_series`.
        reports: The output of :func:`report_series`, for searches that need no verdict.
        meters: The output of :func:`meter_series`.
        links: The distinct pairs of ``location_id`` and ``plant_code``.
    """

    plants: DataFrame
    reports: DataFrame
    meters: DataFrame
    links: DataFrame
    locations: DataFrame
    window: DateWindow

    def stored(self, *names: str) -> "Counties":
        """Return a copy with the named tables materialized in a single job, for reuse."""
        dfs = (getattr(self, name).select(F.struct("*").alias(name)) for name in names)
        unioned = materialize(
            reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        )
        tables = {
            name: unioned.filter(f"{name} IS NOT NULL").select(f"{name}.*")
            for name in names
        }
        return replace(self, **tables)

    @property
    def doubtful(self) -> DataFrame:
        return self.plants.filter(F.col("verdict") == ISSUE)

    @property
    def areas(self) -> DataFrame:
        """``location_id, facility_id, area`` for locations with a non-null state and county."""
        valid_locations = self.locations.filter(
            "state IS NOT NULL AND county IS NOT NULL"
        )
        return valid_locations.selectExpr(
            "location_id", "facility_id", "to_json(array(state, county)) AS area"
        )

    def links_with(self, by_location: DataFrame, how: str = "inner") -> DataFrame:
        """Join the links to a table on ``location_id``, handling skew from hubs with many links."""
        return skew_aware_join(self.links, by_location, "location_id", how)

    def meters_by_area(self) -> DataFrame:
        """Return ``area, id, series, facility_id`` for the meters."""
        meters_with_area = self.meters.join(self.areas, "location_id")
        return meters_with_area.selectExpr(
            "area", "location_id AS id", "series", "facility_id"
        )

    def plants_by_area(self, plants: DataFrame) -> DataFrame:
        """Return one row per plant (``id``) and ``area`` where it has meters, counted in ``n_own``."""
        meter_counts = (
            self.links_with(self.areas)
            .groupBy("plant_code", "area")
            .agg(F.count("*").alias("n_own"))
        )
        return plants.join(meter_counts, "plant_code").withColumnRenamed(
            "plant_code", "id"
        )
