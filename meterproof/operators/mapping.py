"""Meter location to plant mapping: links, integrity checks, change detection and review status."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterproof.functions.text import split_ids
from meterproof.operators.skew import skew_aware_join


def get_meter_signs(
    location_roles: DataFrame, locations: DataFrame, flow_roles: DataFrame
) -> DataFrame:
    """Return ``location_role_id, location_id, role_id, sign`` where location and role exist."""
    return (
        location_roles.join(flow_roles, "role_id")
        .join(locations, "location_id", "left_semi")
        .select("location_role_id", "location_id", "role_id", "sign")
    )


def get_meter_locations(
    location_roles: DataFrame, locations: DataFrame, *columns: str
) -> DataFrame:
    """Return ``location_role_id`` and the given location columns where the location exists."""
    return location_roles.join(locations, "location_id").select(
        "location_role_id", *columns
    )


def get_location_plant_pairs(
    location_plants: DataFrame, plants: DataFrame
) -> DataFrame:
    """Return ``location_id, plant_code`` for known plants, keeping duplicates and null codes."""
    return skew_aware_join(location_plants, plants, "plant_id").select(
        "location_id", "plant_code"
    )


def pair_sort_order() -> list[Column | str]:
    return ["location_id", F.asc_nulls_last("plant_code")]


def deduplicate_links(pairs: DataFrame) -> DataFrame:
    """Return distinct location-plant pairs, excluding null plant codes."""
    return pairs.filter("plant_code IS NOT NULL").distinct()


def _counts_to_problems(df: DataFrame, id_col: str, **count_exprs: str) -> DataFrame:
    """Unpivot named SQL counts into ``problem, subject_id, n`` rows, keeping positive counts."""
    stack_args = ", ".join(
        f"'{problem}', bigint({expr})" for problem, expr in count_exprs.items()
    )
    return (
        df.selectExpr(
            id_col, f"stack({len(count_exprs)}, {stack_args}) AS (problem, n)"
        )
        .filter("n > 0")
        .selectExpr("problem", f"{id_col} AS subject_id", "n")
    )


def find_integrity_problems(
    location_plants: DataFrame, plants: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return ``problem, subject_id, n`` for each integrity violation in the mapping.

    Checks for duplicate links, dangling foreign keys, shared meters, unmapped plants, and missing
    or duplicate plant codes.
    """
    links = location_plants.groupBy("location_id", "plant_id").agg(
        F.count("*").alias("n_rows")
    )
    by_location = (
        links.groupBy("location_id")
        .agg(F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_plants"))
        .join(
            locations.selectExpr("location_id", "true AS known"), "location_id", "left"
        )
    )
    by_plant = (
        links.groupBy("plant_id")
        .agg(F.sum("n_rows").alias("n_rows"))
        .join(plants.withColumn("known", F.lit(True)), "plant_id", "full")
    )
    by_code = plants.filter("plant_code IS NOT NULL").groupBy("plant_code").count()
    problem_dfs = [
        _counts_to_problems(
            by_location,
            "location_id",
            repeated_link="n_rows - n_plants",
            shared_location="if(n_plants > 1, n_plants, 0)",
            unknown_location="if(known, 0, n_rows)",
        ),
        _counts_to_problems(
            by_plant,
            "plant_id",
            unknown_plant="if(known, 0, n_rows)",
            no_code="if(known AND plant_code IS NULL, 1, 0)",
            unmapped_plant="if(n_rows IS NULL, 1, 0)",
        ),
        _counts_to_problems(
            by_code, "plant_code", shared_code="if(`count` > 1, `count`, 0)"
        ),
    ]
    return reduce(DataFrame.unionByName, problem_dfs)


def find_link_changes(pairs: DataFrame, current: DataFrame) -> DataFrame:
    """Find locations added to or removed from each logged plant since its current verdict."""
    location_ids = F.explode(split_ids(F.col("loc_id"))).alias("location_id")
    logged = current.select(
        "plant_code", location_ids, F.lit("removed").alias("change")
    )
    mapped = pairs.join(current, "plant_code", "left_semi").withColumn(
        "change", F.lit("added")
    )
    return (
        logged.unionByName(mapped)
        .groupBy("plant_code", "location_id")
        .agg(F.min("change").alias("change"), F.max("change").alias("other"))
        .filter("change = other")
        .drop("other")
    )


def get_link_findings(
    location_plants: DataFrame, plants: DataFrame, checks: DataFrame
) -> DataFrame:
    """Return each distinct link with the ``finding`` of the latest closed check that lists it."""
    links = location_plants.distinct().join(plants, "plant_id", "left")
    latest_checks = (
        checks.filter("mapping_ok IS NOT NULL")
        .withColumn("location_id", F.explode(split_ids(F.col("loc_id"))))
        .groupBy("plant_code", "location_id")
        .agg(
            F.max("check_id").alias("check_id"),
            F.expr(
                "if(max_by(mapping_ok, check_id), 'approved', 'rejected') AS finding"
            ),
        )
    )
    return (
        links.join(latest_checks, ["plant_code", "location_id"], "left")
        .fillna({"finding": "unreviewed"})
        .select("location_id", "plant_id", "plant_code", "check_id", "finding")
    )


def latest_findings(stored: DataFrame, findings: DataFrame) -> DataFrame:
    """Merge two :func:`get_link_findings` results, keeping the highest ``check_id`` per link.

    On a tie, ``findings`` takes precedence over ``stored``.
    """
    return (
        stored.withColumn("is_new", F.lit(False))
        .unionByName(findings.withColumn("is_new", F.lit(True)))
        .groupBy("location_id", "plant_id")
        .agg(F.expr("max(struct(check_id, is_new, plant_code, finding)) AS winner"))
        .select(
            "location_id",
            "plant_id",
            "winner.plant_code",
            "winner.check_id",
            "winner.finding",
        )
    )


def get_plant_labels(checks: DataFrame) -> DataFrame:
    """Return ``plant_code, mapping_ok, assigned_on`` from each plant's latest closed check."""
    return (
        checks.filter("mapping_ok IS NOT NULL")
        .groupBy("plant_code")
        .agg(
            F.max_by("mapping_ok", "check_id").alias("mapping_ok"),
            F.max_by("assigned_on", "check_id").alias("assigned_on"),
        )
    )
