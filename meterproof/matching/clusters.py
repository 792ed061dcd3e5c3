"""Clustering of plants connected by shared meters, and scoring of each cluster as one site."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterproof.functions.stats import classify_score, r_squared, steady_sum
from meterproof.operators.graphs import connected_components, follow
from meterproof.operators.skew import skew_aware_join
from meterproof.sources.scratch import materialize


def cluster_links(links: DataFrame) -> DataFrame:
    """Add a ``site`` column identifying the connected component of each distinct link.

    Each plant at a location is connected to that location's smallest plant code rather than to
    every other plant, so the edge count is linear, not quadratic, for a hub that feeds many plants.
    """
    links = materialize(links)
    min_plant_codes = links.groupBy("location_id").agg(F.min("plant_code").alias("b"))
    edges = skew_aware_join(links, min_plant_codes, "location_id").selectExpr(
        "plant_code AS a", "b"
    )
    links_with_site = links.withColumn("site", F.col("plant_code"))
    return materialize(follow(links_with_site, "site", connected_components(edges)))


def _site_sizes(clustered: DataFrame) -> DataFrame:
    return clustered.groupBy("site").agg(
        F.expr("min(plant_code) AS cluster_id"),
        F.expr("count(DISTINCT plant_code) AS n_plants"),
        F.expr("count(DISTINCT location_id) AS n_locations"),
    )


def plant_clusters(clustered: DataFrame) -> DataFrame:
    """Return ``plant_code, cluster_id, n_plants, n_locations`` for each plant.

    ``cluster_id`` is the smallest plant code in the cluster.
    """
    members = clustered.select("site", "plant_code").distinct()
    return skew_aware_join(members, _site_sizes(clustered), "site").drop("site")


def score_clusters(
    clustered: DataFrame, volumes: DataFrame, reported: DataFrame, threshold: float
) -> DataFrame:
    """Score each multi-plant cluster as one site, counting each of its meters once.

    A month is included only if every plant in the cluster reported a value for it.
    """
    keys = ["cluster_id", "n_plants"]
    sizes = _site_sizes(clustered).filter("n_plants > 1")
    multi_plant_links = materialize(skew_aware_join(clustered, sizes, "site"))
    metered = volumes.join(
        multi_plant_links.select(*keys, "location_id").distinct(), "location_id"
    )
    members = multi_plant_links.select(*keys, "plant_code").distinct()
    member_reports = members.join(reported.hint("merge"), "plant_code", "left")
    return (
        metered.select(*keys, "month", "measured")
        .unionByName(
            member_reports.select(*keys, "month", "reported"), allowMissingColumns=True
        )
        .groupBy(*keys, "month")
        .agg(
            F.expr("sum(measured) AS measured"),
            F.when(F.expr("count(reported) = n_plants"), steady_sum("reported")).alias(
                "reported"
            ),
        )
        .groupBy(*keys)
        .agg(
            F.expr("count(reported, measured) AS n_months"),
            r_squared("reported", "measured").alias("r2"),
        )
        .withColumn("verdict", classify_score(F.col("r2"), threshold))
    )
