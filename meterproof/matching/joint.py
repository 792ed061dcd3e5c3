"""Jointly reassign the meters of each county to its plants using local search.

Each meter is assigned to at most one plant. A plant's agreement is the square of its positive
correlation with the sum of its meters. The objective is the county's total agreement minus
``CHANGE_COST`` for each link added to or removed from the current mapping. The search converges
when assigning, reassigning or unassigning any single meter no longer improves the objective.

In each iteration every plant proposes its best move, and a move is accepted if it ranks first for
its meter and both its plants. Accepted moves never conflict, so the objective increases. A county
that fits in one tile runs all its iterations in one task, while a larger one needs a Spark job per
iteration. Both paths produce the same moves. A plant takes part in at most one move per iteration,
so the number of iterations is at least the largest number of moves for any one plant.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterproof.functions.stats import MIN_MONTHS
from meterproof.matching.counties import Counties
from meterproof.matching.market import CHANGE_COST, MOVE_SCHEMA, agreement, find_moves
from meterproof.matching.tiles import TileSearch, TileSize
from meterproof.matching.vectors import sum_series, to_matrix
from meterproof.operators.skew import skew_aware_join
from meterproof.sources.scratch import materialize


def remap_meters(
    counties: Counties, threshold: float, size: TileSize = TileSize(2048, 4096)
) -> DataFrame:
    """Return an ``action`` for every metered location, with one row per ``mapped_to`` plant.

    ``plant_code`` is the plant proposed for the meter, if any. The action is ``keep``, ``cut`` or
    ``move`` for an existing link, and ``add`` or ``leave`` for an unmapped meter. Links of plants
    without a year of reports or a county are ``unjudged``. If a meter has several links, only the
    link to the plant with the highest agreement counts in the search; it is flagged ``is_main``.
    ``agreement_before`` and ``agreement`` score the proposed plant against its current and its
    proposed meters respectively.
    """
    counties, n_months = counties.stored("reports", "meters"), counties.window.n_months
    plants = materialize(_eligible_plants(counties))
    meters = materialize(_initial_assignments(counties, plants, threshold))
    search = TileSearch(find_moves, MOVE_SCHEMA, n_months, size)
    active_meters = meters
    while True:
        plant_totals = _with_assigned_totals(plants, active_meters)
        targets = _with_marginal_value(active_meters, plant_totals, n_months)
        moves = materialize(search.run(plant_totals, targets))
        meters = _apply_moves(meters, moves.filter("profit IS NULL"))
        candidate_moves = moves.filter("profit IS NOT NULL")
        if candidate_moves.isEmpty():
            return _derive_actions(
                counties, plants, _build_proposal(meters, plants, n_months)
            )
        meters = materialize(
            _apply_moves(meters, _select_non_conflicting_moves(candidate_moves))
        )
        candidate_meters = meters.join(
            candidate_moves.selectExpr("location_id AS id"), "id", "left_semi"
        )
        active_areas = materialize(candidate_meters.select("area").distinct())
        active_meters = skew_aware_join(meters, active_areas, "area", "left_semi")


def _agreement_column(n_months: int, exclude_col: str | None = None) -> Column:
    """Return the agreement of ``reported`` with ``total``, minus ``exclude_col`` if given."""

    @F.arrow_udf("double")
    def compute_agreement(
        reported: pa.Array, total: pa.Array, count: pa.Array, excluded: pa.Array
    ) -> pa.Array:
        totals, counts = (
            np.nan_to_num(to_matrix(column, n_months)) for column in (total, count)
        )
        excluded_values = to_matrix(excluded, n_months)
        remaining = totals - np.nan_to_num(excluded_values), counts - ~np.isnan(
            excluded_values
        )
        return pa.array(agreement(to_matrix(reported, n_months), *remaining))

    return compute_agreement(
        "reported", "total", "n_meters", exclude_col or F.slice("total", 1, 0)
    )


def _location_areas(locations: DataFrame) -> DataFrame:
    """Return ``location_id, area``, normalizing the case and padding of state and county."""
    area = "to_json(array(initcap(trim(state)), initcap(trim(county)))) AS area"
    return locations.dropna(subset=["state", "county"]).selectExpr("location_id", area)


def _eligible_plants(counties: Counties) -> DataFrame:
    """Return plants with a year of reports, each assigned to the county with most of its meters."""
    primary_areas = (
        counties.links_with(_location_areas(counties.locations))
        .groupBy("plant_code", "area")
        .count()
        .groupBy("plant_code")
        .agg(F.max_by("area", F.struct("count", "area")).alias("area"))
    )
    mapped_totals = sum_series(counties.links_with(counties.meters), "plant_code")
    return (
        counties.reports.filter(F.size("reported") >= MIN_MONTHS)
        .join(primary_areas, "plant_code")
        .join(mapped_totals, "plant_code", "left")
        .withColumn("agreement_before", _agreement_column(counties.window.n_months))
        .selectExpr("area", "plant_code AS id", "reported", "agreement_before")
    )


def _initial_assignments(
    counties: Counties, plants: DataFrame, threshold: float
) -> DataFrame:
    """Return the initial search state as ``area, id, series, mapped_to, holder``.

    Plants that meet the threshold keep their meters, and doubtful plants start with none. Meters
    mapped only to plants without reports are excluded, as there is no evidence against those links.
    """
    plant_scores = plants.selectExpr("id AS plant_code", "area", "agreement_before")
    best_links = (
        skew_aware_join(counties.links, plant_scores, "plant_code", "left")
        .groupBy("location_id")
        .agg(F.expr("max(struct(agreement_before, plant_code, area)) AS claim"))
    )
    meets_threshold = f"claim.agreement_before >= {threshold}D"
    assignments = materialize(
        counties.meters.join(_location_areas(counties.locations), "location_id", "left")
        .join(best_links, "location_id", "left")
        .filter("claim IS NULL OR claim.area IS NOT NULL")
        .selectExpr(
            f"if({meets_threshold}, claim.area, coalesce(area, claim.area)) AS area",
            "location_id AS id",
            "series",
            "claim.plant_code AS mapped_to",
            f"if({meets_threshold}, claim.plant_code, NULL) AS holder",
        )
    )
    return skew_aware_join(
        assignments, plants.select("area").distinct(), "area", "left_semi"
    )


def _with_assigned_totals(plants: DataFrame, meters: DataFrame) -> DataFrame:
    totals = sum_series(meters.filter("holder IS NOT NULL"), "holder")
    return plants.join(totals.withColumnRenamed("holder", "id"), "id", "left")


def _with_marginal_value(
    meters: DataFrame, plant_totals: DataFrame, n_months: int
) -> DataFrame:
    """Add ``worth``, the marginal value of each meter to its assigned plant."""
    plant_state = plant_totals.selectExpr(
        "id AS holder", "reported", "total", "n_meters"
    )
    link_adjustment = F.when(F.expr("holder = mapped_to"), CHANGE_COST).otherwise(
        -CHANGE_COST
    )
    marginal_value = (
        _agreement_column(n_months)
        - _agreement_column(n_months, "series")
        + link_adjustment
    )
    assigned = skew_aware_join(
        meters.filter("holder IS NOT NULL"), plant_state, "holder"
    )
    assigned = assigned.select(*meters.columns, marginal_value.alias("worth"))
    return assigned.union(
        meters.filter("holder IS NULL").withColumn("worth", F.lit(0.0))
    )


def _select_non_conflicting_moves(candidate_moves: DataFrame) -> DataFrame:
    """Keep each plant's best move across tiles if it ranks first for its meter and its plants."""
    participants = "stack(3, 'meter', offer.location_id, 'plant', offer.giver, 'plant', offer.taker)"
    return (
        candidate_moves.groupBy(F.coalesce("taker", "giver"))
        .agg(F.expr("max(struct(profit, location_id, giver, taker)) AS offer"))
        .selectExpr("offer", f"{participants} AS (kind, party)")
        .filter("party IS NOT NULL")
        .groupBy("kind", "party")
        .agg(F.max("offer").alias("offer"))
        .groupBy("offer")
        .agg(F.count("*").alias("n_won"))
        .filter("n_won = if(offer.giver IS NULL OR offer.taker IS NULL, 2, 3)")
        .select(*(f"offer.{name}" for name in candidate_moves.columns))
    )


def _apply_moves(meters: DataFrame, moves: DataFrame) -> DataFrame:
    changes = moves.selectExpr("location_id AS id", "taker", "true AS has_moved")
    new_holder = F.expr("if(has_moved, taker, holder)")
    return (
        meters.join(changes, "id", "left")
        .withColumn("holder", new_holder)
        .select(*meters.columns)
    )


def _build_proposal(meters: DataFrame, plants: DataFrame, n_months: int) -> DataFrame:
    plant_scores = _with_assigned_totals(plants, meters).withColumn(
        "agreement", _agreement_column(n_months)
    )
    plant_scores = plant_scores.selectExpr(
        "id AS holder", "agreement_before", "agreement"
    )
    assigned = skew_aware_join(
        meters.filter("holder IS NOT NULL"), plant_scores, "holder"
    )
    return assigned.unionByName(
        meters.filter("holder IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "id AS location_id",
        "area AS search_area",
        "holder AS plant_code",
        "mapped_to AS main_link",
        "agreement_before",
        "agreement",
    )


def _derive_actions(
    counties: Counties, plants: DataFrame, proposal: DataFrame
) -> DataFrame:
    evaluated_plants = plants.selectExpr("id AS mapped_to", "true AS is_judged")
    links = counties.links.withColumnRenamed("plant_code", "mapped_to")
    action = """CASE WHEN mapped_to IS NULL THEN if(plant_code IS NULL, 'leave', 'add')
                     WHEN is_judged IS NULL THEN 'unjudged'
                     WHEN plant_code = mapped_to THEN 'keep'
                     WHEN plant_code IS NULL OR mapped_to <> main_link THEN 'cut'
                     ELSE 'move' END AS action"""
    meters = counties.meters.drop("series").join(
        _location_areas(counties.locations), "location_id", "left"
    )
    meters = materialize(meters.join(proposal, "location_id", "left"))
    mapped = skew_aware_join(
        skew_aware_join(links, evaluated_plants, "mapped_to", "left"),
        meters,
        "location_id",
    )
    unmapped = meters.join(
        links.select("location_id").distinct(), "location_id", "left_anti"
    )
    return mapped.unionByName(unmapped, allowMissingColumns=True).selectExpr(
        "get_json_object(nvl(search_area, area), '$[0]') AS state",
        "get_json_object(nvl(search_area, area), '$[1]') AS county",
        "location_id",
        "plant_code",
        "mapped_to",
        action,
        "search_area IS NOT NULL AND mapped_to <=> main_link AS is_main",
        "agreement_before",
        "agreement",
    )
