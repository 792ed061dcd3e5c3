"""Gas volume breakdowns: regional rollups, daily drilldowns, unmapped and shared locations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterproof.functions.stats import CONFIRMED
from meterproof.operators.skew import Lookup, skew_aware_join
from meterproof.sources.scratch import materialize

PLANTS_PER_SHARD = 16


def find_busiest_plant(flows: DataFrame, meter_plants: Lookup) -> int | None:
    """Return the plant code with the most flow rows (lowest on a tie), or None if none has any."""
    role_counts = flows.groupBy("location_role_id").count()
    plant_counts = (
        meter_plants.join_totals(role_counts)
        .filter("plant_code IS NOT NULL")
        .groupBy("plant_code")
        .agg(F.sum("count").alias("n_rows"))
    )
    top_row = plant_counts.orderBy(F.desc("n_rows"), "plant_code").first()
    return top_row.plant_code if top_row else None


def build_daily_drilldown(signed_flows: DataFrame, reported: DataFrame) -> DataFrame:
    """Return daily and month-to-date volume per plant and location, with the reported monthly value."""
    daily_totals = signed_flows.groupBy(
        "plant_code", "location_id", "month", "gas_day"
    ).agg(F.expr("sum(total_volume) AS volume"))
    mtd_window = Window.partitionBy("plant_code", "location_id", "month").orderBy(
        "gas_day"
    )
    return (
        daily_totals.withColumn("month_to_date", F.sum("volume").over(mtd_window))
        .join(reported, ["plant_code", "month"], "left")
        .select(
            "plant_code",
            "location_id",
            "gas_day",
            "volume",
            "month_to_date",
            "reported",
        )
    )


def get_location_status(
    locations: DataFrame, links: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Return each location's region and ``is_confirmed``, which is null for unmapped locations."""
    mapped = (
        links.join(verdicts, "plant_code", "left")
        .groupBy("location_id")
        .agg(F.bool_or(F.col("verdict").eqNullSafe(CONFIRMED)).alias("is_confirmed"))
    )
    return locations.select("location_id", "state", "county").join(
        mapped, "location_id", "left"
    )


def rollup_by_region(volumes: DataFrame, location_status: Lookup) -> DataFrame:
    """Roll up monthly total, mapped and confirmed volume by county, by state and overall."""
    measures = ["total_volume", "mapped_volume", "confirmed_volume"]
    county_totals = (
        location_status.join_totals(volumes)
        .groupBy("month", "state", "county")
        .agg(
            F.expr("sum(measured) AS total_volume"),
            F.expr(
                "sum(measured) FILTER (WHERE is_confirmed IS NOT NULL) AS mapped_volume"
            ),
            F.expr("sum(measured) FILTER (WHERE is_confirmed) AS confirmed_volume"),
        )
        .filter("total_volume IS NOT NULL")
    )
    grouping_sets = [["month", "state", "county"], ["month", "state"], ["month"]]
    grain = F.expr(
        "CASE grouping_id() WHEN 0 THEN 'county' WHEN 1 THEN 'state' ELSE 'all' END"
    )
    return (
        county_totals.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            grain.alias("grain"),
            *(F.zeroifnull(F.sum(name)).alias(name) for name in measures),
        )
        .select("grain", *grouping_sets[0], *measures)
    )


def find_top_unmapped_deliveries(
    location_months: DataFrame,
    links: DataFrame,
    locations: DataFrame,
    per_state: int = 20,
) -> DataFrame:
    """Return the unmapped locations with the largest net delivered volume in each state.

    Spark also applies the limit on the map side, so a large state is not sorted in one task.
    """
    totals = (
        location_months.groupBy("location_id")
        .agg(F.expr("sum(measured) AS volume"), F.expr("count(measured) AS n_months"))
        .filter("volume > 0")
    )
    rank_window = Window.partitionBy("state").orderBy(F.desc("volume"), "location_id")
    return (
        totals.join(locations.join(links, "location_id", "left_anti"), "location_id")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= per_state)
        .select("location_id", "state", "place", "facility_id", "volume", "n_months")
    )


def allocate_shared_volumes(
    location_months: DataFrame, links: DataFrame, reported: DataFrame
) -> DataFrame:
    """Allocate each shared location's monthly volume to its plants, pro rata by reported volume.

    A hub may supply a very large number of plants. To avoid skew, a location's plants are hashed
    into shards, and its volumes and total weights are replicated to each shard.
    """
    plant_counts = (
        links.groupBy("location_id")
        .agg(F.expr("count(*) AS n_plants"))
        .filter("n_plants > 1")
    )
    plant_counts = materialize(plant_counts)
    n_shards = f"ceil(n_plants / {PLANTS_PER_SHARD})"
    exploded_shards = F.expr(f"explode(sequence(0L, {n_shards} - 1))")
    plant_shard = F.expr(f"pmod(xxhash64(plant_code), {n_shards})")
    shared_links = skew_aware_join(links, plant_counts, "location_id").withColumn(
        "shard", plant_shard
    )
    weighted = (
        Lookup.of(plant_counts, "location_id", bound=plant_counts)
        .join_totals(location_months.filter("measured IS NOT NULL"))
        .withColumn("shard", exploded_shards)
        .join(shared_links.drop("n_plants").hint("merge"), ["location_id", "shard"])
        .join(reported.hint("merge"), ["plant_code", "month"], "left")
        .withColumn("weight", F.expr("greatest(reported, 0D)"))
    )
    total_weights = (
        weighted.groupBy("location_id", "month", "n_plants")
        .agg(F.expr("sum(weight) AS total_weight"))
        .withColumn("shard", exploded_shards)
        .drop("n_plants")
    )
    return weighted.join(total_weights, ["location_id", "month", "shard"]).selectExpr(
        "location_id",
        "month",
        "plant_code",
        "coalesce(try_divide(weight, total_weight), 1 / n_plants) AS share",
        "share * measured AS allocated",
    )
