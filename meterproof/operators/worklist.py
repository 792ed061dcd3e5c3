"""Assign audit results to the analysts responsible for each pipe."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterproof.functions.text import first_id, replace_commas

NOT_AVAILABLE = "NA"
DETAIL_COLUMNS = [
    "analyst",
    "pipe_id",
    "location_name",
    "facility_id",
    "county",
    "state",
]
SAMPLE_BAND_BITS = 12


def filter_analyst_attributes(
    pipe_attributes: DataFrame, analysts: Sequence[str]
) -> DataFrame:
    """Return attributes of any type whose value exactly matches an allowed analyst's name."""
    return pipe_attributes.filter(F.col("attr_value").isin(list(analysts)))


def location_owners(
    locations: DataFrame, pipe_attributes: DataFrame, analysts: Sequence[str]
) -> DataFrame:
    """Return each location whose pipe has allowed analysts, with the alphabetically first one.

    Attributes are aggregated to one row per pipe before the join to avoid duplicating locations.
    """
    analysts_by_pipe = (
        filter_analyst_attributes(pipe_attributes, analysts)
        .groupBy("pipe_id")
        .agg(F.expr("collect_set(attr_value) AS names"))
    )
    return locations.join(analysts_by_pipe, "pipe_id").selectExpr(
        "location_id",
        "array_min(names) AS analyst",
        "bigint(size(names)) AS n_analysts",
        *DETAIL_COLUMNS[1:],
    )


def join_owner_details(results: DataFrame, owners: DataFrame) -> DataFrame:
    """Add the ``DETAIL_COLUMNS`` of each result's first location.

    All of them are null if the location has no owner or no name.
    """
    named_locations = owners.filter("location_name IS NOT NULL").select(
        "location_id", *DETAIL_COLUMNS
    )
    keyed_results = results.withColumn("location_id", first_id(F.col("loc_id")))
    return keyed_results.join(named_locations, "location_id", "left").drop(
        "location_id"
    )


def fill_missing_details(df: DataFrame) -> DataFrame:
    """Cast the ``DETAIL_COLUMNS`` to strings and fill nulls with ``NOT_AVAILABLE``."""
    string_columns = {name: F.col(name).cast("string") for name in DETAIL_COLUMNS}
    return df.withColumns(string_columns).fillna(NOT_AVAILABLE, DETAIL_COLUMNS)


def worklist(results: DataFrame, owners: DataFrame) -> DataFrame:
    """Return every result, regardless of status, with its analyst and location details."""
    enriched = fill_missing_details(join_owner_details(results, owners))
    return enriched.withColumn("location_name", replace_commas(F.col("location_name")))


def exclude_assigned_results(results: DataFrame, assigned: DataFrame) -> DataFrame:
    """Return the results whose (plant, first location) pair has not been assigned yet.

    IDs are never negative, so -1 is a safe sentinel that lets unparseable IDs match in the join.
    """
    first_location = F.coalesce(first_id(F.col("loc_id")), F.lit(-1))
    assigned_keys = assigned.select(
        "plant_code", first_location.alias("first_location")
    ).distinct()
    keyed_results = results.withColumn("first_location", first_location)
    return keyed_results.join(
        assigned_keys, ["plant_code", "first_location"], "left_anti"
    ).select(*results.columns)


def summarize_workload(worklist_df: DataFrame) -> DataFrame:
    """Count worklist rows by status per analyst and pipe, per analyst, and overall."""
    counts = [
        F.expr("count_if(status = 'good') AS n_good"),
        F.expr("count_if(status = 'bad') AS n_bad"),
        F.expr("count_if(status = 'N/A') AS n_na"),
        F.expr("count(DISTINCT plant_code) AS n_plants"),
    ]
    grain = F.expr(
        "CASE grouping_id() WHEN 0 THEN 'pipe' WHEN 1 THEN 'analyst' ELSE 'all' END"
    )
    return (
        worklist_df.rollup("analyst", "pipe_id")
        .agg(grain.alias("grain"), *counts)
        .select("grain", "analyst", "pipe_id", "n_good", "n_bad", "n_na", "n_plants")
    )


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, one_in: int, seed: int
) -> DataFrame:
    """Sample exactly ``ceil(n_group / one_in)`` rows per stratum, adding its size as ``n_group``.

    Rows with the lowest seeded hash of their unique key are selected. Hashes are first counted per
    range bucket (``band``): buckets entirely below the cutoff are kept whole, and ranking only
    matters in the bucket containing the cutoff. This avoids sorting a large stratum in a single
    task. Strata columns must not be null.
    """
    hashed = df.withColumn("lot", F.xxhash64(F.lit(seed), key)).withColumn(
        "band", F.shiftright("lot", 64 - SAMPLE_BAND_BITS)
    )
    stratum_window = Window.partitionBy(*strata)
    n_group = F.sum("n_band").over(stratum_window)
    n_preceding = F.sum("n_band").over(stratum_window.orderBy("band")) - F.col("n_band")
    quotas = (
        hashed.groupBy(*strata, "band")
        .agg(F.count("*").alias("n_band"))
        .withColumns(
            {"n_group": n_group, "quota": F.ceil(n_group / one_in) - n_preceding}
        )
        .filter("quota > 0")
    )
    rank_in_band = F.row_number().over(
        Window.partitionBy(*strata, "band").orderBy("lot", key)
    )
    return (
        hashed.join(quotas, [*strata, "band"])
        .withColumn("place", rank_in_band)
        .filter("place <= quota")
        .select(*df.columns, "n_group")
    )
