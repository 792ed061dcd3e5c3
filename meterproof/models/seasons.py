"""Cluster plants by seasonal profile, such as base load or summer peak."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterproof.sources.scratch import materialize

MONTHS = range(12)
PLANTS_PER_PARTITION = 200_000


def compute_seasonal_profiles(reported: DataFrame) -> DataFrame:
    """Return ``plant_code, profile``: the twelve calendar-month means, normalized to sum to 1."""
    monthly_means = [
        F.expr(f"avg(if(season = {n + 1}, reported, NULL))") for n in MONTHS
    ]
    return (
        reported.withColumn("season", F.month("month"))
        .groupBy("plant_code")
        .agg(F.array(*monthly_means).alias("means"))
        .withColumn("total", F.expr("aggregate(means, 0D, (sum, mean) -> sum + mean)"))
        .filter("total > 0 AND total < double('inf')")
        .selectExpr("plant_code", "transform(means, mean -> mean / total) AS profile")
    )


def cluster_profiles(profiles: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    """Run k-means and return ``plant_code, cluster_id`` and the ``distance`` to the centroid.

    K-means initialization samples per partition, so rows are first repartitioned and sorted by
    ``plant_code`` to make the result independent of the input partitioning.
    """
    profiles = materialize(profiles)
    n_plants = profiles.count()
    if not n_plants:
        return profiles.selectExpr("plant_code", "0 AS cluster_id", "0D AS distance")
    vectors = profiles.withColumn("features", array_to_vector(F.col("profile")))
    repartitioned = vectors.repartition(
        math.ceil(n_plants / PLANTS_PER_PARTITION), "plant_code"
    )
    # The default block solver fails when there are fewer distinct profiles than clusters.
    k_means = KMeans(
        k=n_clusters,
        seed=seed,
        maxIter=100,
        tol=1e-5,
        solver="row",
        predictionCol="cluster_id",
    )
    clustered = k_means.fit(repartitioned.sortWithinPartitions("plant_code")).transform(
        vectors
    )

    centroid = F.array(*(F.expr(f"avg(profile[{n}])") for n in MONTHS))
    centroids = clustered.groupBy("cluster_id").agg(centroid.alias("centre"))
    squared_distance = " + ".join(f"pow(profile[{n}] - centre[{n}], 2)" for n in MONTHS)
    return clustered.join(F.broadcast(centroids), "cluster_id").selectExpr(
        "plant_code", "cluster_id", f"sqrt({squared_distance}) AS distance"
    )
