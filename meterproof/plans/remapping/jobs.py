"""Jobs that export the mapping, cluster its plants, and search for better matches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterproof.functions.stats import ISSUE
from meterproof.matching import (
    candidates,
    clusters,
    joint,
    names,
    neighbours,
    one_to_one,
    repair,
    similar,
)
from meterproof.matching.counties import meter_series, report_series
from meterproof.operators import mapping, series
from meterproof.operators.skew import add_global_row_number
from meterproof.plans.data import AuditData
from meterproof.settings import STANDARD, Settings
from meterproof.sources.scratch import materialize


def location_plant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location-to-plant mapping with row numbers in location order."""
    return add_global_row_number(
        AuditData(spark, data_dir).pairs, mapping.pair_sort_order()
    )


def mapping_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group plants into connected components linked by shared meters."""
    return clusters.plant_clusters(
        clusters.cluster_links(AuditData(spark, data_dir).links)
    )


def cluster_scores(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Score each cluster of plants that share meters as one site, counting each meter once."""
    data = AuditData(spark, data_dir, settings)
    return clusters.score_clusters(
        clusters.cluster_links(data.links),
        data.location_volumes,
        data.reported,
        settings.threshold,
    )


def candidate_locations(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STANDARD,
    *,
    per_plant: int = 3,
) -> DataFrame:
    """Find the same-county meters that correlate best with each flagged plant's reports."""
    return candidates.find_best_candidates(
        AuditData(spark, data_dir, settings).counties, per_plant
    )


def swapped_mappings(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Find pairs of flagged plants in the same county that match each other's meters."""
    counties = AuditData(spark, data_dir, settings).counties
    return candidates.find_swapped_pairs(counties, settings.threshold)


def nearby_plant_matches(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STANDARD,
    *,
    per_plant: int = 3,
    radius_km: float = 25.0,
) -> DataFrame:
    """Check whether a flagged plant's meters actually supply one of its nearest neighbours."""
    data = AuditData(spark, data_dir, settings)
    sites = neighbours.sites(series.extract_metadata(data.payloads))
    plants = materialize(data.counties.plants.join(sites, "plant_code"))
    flagged_plants = plants.filter(F.col("verdict") == ISSUE)
    nearest = neighbours.find_nearest_neighbours(
        flagged_plants.select(*sites.columns),
        plants.select(*sites.columns),
        per_plant,
        radius_km,
    )
    return neighbours.score_neighbours(nearest, plants)


def repair_mapping(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Improve each flagged plant's meter set by adding or removing one meter at a time."""
    return repair.repair_mappings(AuditData(spark, data_dir, settings).counties)


def rematch_one_to_one(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Match flagged plants one-to-one to replacement meters, excluding confirmed plants' meters."""
    return one_to_one.rematch(
        AuditData(spark, data_dir, settings).counties, settings.threshold
    )


def joint_remap(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Jointly reassign all meters in each county to its plants to improve the overall fit."""
    return joint.remap_meters(
        AuditData(spark, data_dir, settings).counties, settings.threshold
    )


def similar_series_search(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Search all meters for the series most similar to each plant's, regardless of the mapping."""
    data = AuditData(spark, data_dir, settings)
    hashing = similar.Hashing.sized_for(data.table("locations").count())
    meters = meter_series(data.location_months, settings.window)
    reports = report_series(data.reported, settings.window)
    return similar.find_best_matches(
        reports, meters, settings.window, hashing, settings.seed
    )


def match_plant_names(
    spark: SparkSession, data_dir: str, *, min_similarity: float = names.MIN_SIMILARITY
) -> DataFrame:
    """Fuzzy-match plant names against all meter names, as evidence independent of volumes."""
    data = AuditData(spark, data_dir)
    plants = series.extract_plant_names(data.table("series_payloads")).toDF(
        "id", "name"
    )
    locations = data.table("locations").selectExpr(
        "location_id AS id", "location_name AS name"
    )
    matches = names.match_names(plants, locations, min_similarity)
    mapped_links = data.links.withColumn("mapped", F.lit(True))
    return matches.join(mapped_links, ["plant_code", "location_id"], "left").fillna(
        False
    )
