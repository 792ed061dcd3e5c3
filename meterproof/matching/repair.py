"""Improve each doubtful plant's meter set by hill climbing, one addition or removal at a time."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterproof.functions.stats import RANK_DECIMALS
from meterproof.functions.text import join_ids
from meterproof.matching.counties import Counties
from meterproof.matching.shortlists import Selection, select_targets
from meterproof.matching.tiles import TileSize
from meterproof.matching.vectors import MeterMatrix, sum_series, meter_set_correlation
from meterproof.operators.scoring import collect_location_ids
from meterproof.operators.skew import skew_aware_join
from meterproof.sources.scratch import materialize

MIN_GAIN = 0.02
OUTCOME_SCHEMA = (
    "moves:array<bigint>, own_moved:array<bigint>, start_fit:double, final_fit:double"
)


def repair_mappings(
    counties: Counties, size: TileSize = TileSize(128, 8192)
) -> DataFrame:
    """Hill-climb from each doubtful plant's mapped meters to a local optimum within its counties.

    Mapped meters without a county are grouped into a separate area keyed by the plant code.
    """
    link_areas = counties.links_with(counties.areas, "left").selectExpr(
        "plant_code",
        "location_id",
        "area IS NULL AS is_stray",
        "nvl(area, string(plant_code)) AS area",
    )
    link_areas = materialize(link_areas)
    plant_areas = link_areas.select("plant_code", "area").distinct()
    mapped_totals = sum_series(counties.links_with(counties.meters), "plant_code")
    plants = skew_aware_join(
        plant_areas, counties.doubtful.join(mapped_totals, "plant_code"), "plant_code"
    )
    seekers = plants.selectExpr(
        "area", "plant_code AS id", "reported", "total", "n_meters"
    )
    meters_without_county = skew_aware_join(
        link_areas.filter("is_stray"), counties.meters, "location_id"
    )
    targets = counties.meters_by_area().select("area", "id", "series")
    targets = targets.union(
        meters_without_county.select("area", "location_id", "series")
    )
    existing_links = link_areas.selectExpr(
        "area", "plant_code AS id", "location_id AS target_id"
    )
    n_months = counties.window.n_months
    results = select_targets(
        seekers, targets, climb, OUTCOME_SCHEMA, n_months, size, existing_links
    )
    return _with_final_sets(
        results.withColumnRenamed("id", "plant_code"), counties.links
    )


def _with_final_sets(results: DataFrame, links: DataFrame) -> DataFrame:
    """Apply the moves to the existing links to get each plant's final meter set.

    Each move toggles a meter, so it is a member if its link and moves add up to an odd count.
    """
    members = (
        results.select("plant_code", F.explode("moves").alias("location_id"))
        .unionByName(links)
        .groupBy("plant_code", "location_id")
        .agg(F.expr("bit_xor(1) = 1 AS is_member"))
        .filter("is_member")
    )
    loc_id = F.coalesce(join_ids(F.col("location_ids")), F.lit("")).alias("loc_id")
    return results.join(collect_location_ids(members), "plant_code", "left").select(
        "plant_code", loc_id, F.size("moves").alias("n_moves"), "start_fit", "final_fit"
    )


def climb(plant: dict, meters: MeterMatrix, is_offered: np.ndarray) -> Selection:
    """Repeatedly apply the move that improves the fit most, while its gain exceeds ``MIN_GAIN``.

    The returned ``merit`` compares results move by move, so they rank in the order that a search
    over all meters would prefer.
    """
    moved_mapped_ids = plant["outcome"]["own_moved"] if plant["outcome"] else []
    is_mapped = np.isin(meters.ids, [*plant["tied"], *moved_mapped_ids])
    signs = np.where(is_mapped, -1, 1)
    total = np.nan_to_num(plant["total"])
    count = np.nan_to_num(plant["n_meters"])
    start_fit = fit = float(meter_set_correlation(plant["reported"], total, count))
    rank_key, moves = [], []
    while True:
        fits = meters.fits_after_step(plant["reported"], total, count, signs)
        scores = np.where(is_offered, np.rint(fits * 10**RANK_DECIMALS), -np.inf)
        best = int(scores.argmax())
        if fits[best] - fit <= MIN_GAIN:
            break
        fit = float(fits[best])
        total += signs[best] * meters.values[best]
        count += signs[best] * meters.present[best]
        signs[best] *= -1
        rank_key += [int(scores[best]), -int(meters.ids[best])]
        moves.append(best)
    outcome = {
        "moves": meters.ids[moves],
        "own_moved": meters.ids[moves][is_mapped[moves]],
        "start_fit": start_fit,
        "final_fit": fit,
    }
    return Selection(rank_key, moves, outcome)
