"""Candidate meter matches and swapped meter assignments for plants flagged with an issue."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterproof.functions.stats import MIN_MONTHS, RANK_DECIMALS
from meterproof.matching.counties import Counties
from meterproof.matching.tiles import Tile, TileSearch, TileSize
from meterproof.matching.vectors import correlate_all


def find_best_candidates(
    counties: Counties, per_plant: int, min_r2: float = 0.0, size: TileSize = TileSize()
) -> DataFrame:
    """For each flagged plant, rank other meters in its counties by correlation with its reports.

    Returns ``plant_code, place, location_id, n_months, r``, for positive correlations only. Each
    tile emits its top ``per_plant + n_own`` meters, since up to ``n_own`` of them may already be
    linked to the plant. The global top ``per_plant`` is therefore exact after the anti join.
    """

    def search_tile(tile: Tile) -> dict:
        n, r = correlate_all(tile.seekers["reported"], tile.targets["series"])
        eligible = (n >= MIN_MONTHS) & (r > 0) & (r**2 >= min_r2)
        order = np.where(eligible, -r.round(RANK_DECIMALS), np.inf).argsort(
            axis=1, kind="stable"
        )
        top_k = np.minimum(
            per_plant + tile.seekers["n_own"].astype(int), eligible.sum(axis=1)
        )
        plant_idx, ranks = np.nonzero(np.arange(order.shape[1]) < top_k[:, None])
        meter_idx = order[plant_idx, ranks]
        return {
            "plant_code": tile.seekers["id"][plant_idx],
            "location_id": tile.targets["id"][meter_idx],
            "n_months": n[plant_idx, meter_idx],
            "r": r[plant_idx, meter_idx],
        }

    flagged_plants = counties.plants_by_area(
        counties.doubtful.select("plant_code", "reported")
    )
    schema = "plant_code bigint, location_id bigint, n_months bigint, r double"
    rank_window = Window.partitionBy("plant_code").orderBy(
        F.round("r", RANK_DECIMALS).desc(), "location_id"
    )
    return (
        TileSearch(search_tile, schema, counties.window.n_months, size)
        .run(flagged_plants, counties.meters_by_area())
        .join(counties.links, ["plant_code", "location_id"], "left_anti")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= per_plant)
        .select("plant_code", "place", "location_id", "n_months", "r")
    )


def find_swapped_pairs(
    counties: Counties, threshold: float, size: TileSize = TileSize()
) -> DataFrame:
    """Find pairs of flagged plants in one county whose reports each match the other's meters."""

    def search_tile(tile: Tile) -> dict:
        codes_a = tile.seekers["id"]
        codes_b = tile.targets["id"]
        is_swap, scores = codes_a[:, None] < codes_b, []
        for col_a, col_b in [("reported", "measured"), ("measured", "reported")]:
            n, r = correlate_all(tile.seekers[col_a], tile.targets[col_b])
            is_swap &= (n >= MIN_MONTHS) & (r**2 >= threshold)
            scores.append(r**2)
        idx_a, idx_b = np.nonzero(is_swap)
        return {
            "plant_a": codes_a[idx_a],
            "plant_b": codes_b[idx_b],
            "r2_a": scores[0][idx_a, idx_b],
            "r2_b": scores[1][idx_a, idx_b],
        }

    plants = counties.plants_by_area(counties.doubtful).select(
        "area", "id", "reported", "measured"
    )
    schema = "plant_a bigint, plant_b bigint, r2_a double, r2_b double"
    return (
        TileSearch(search_tile, schema, counties.window.n_months, size)
        .run(plants, plants)
        .groupBy("plant_a", "plant_b")
        .agg(F.max("r2_a").alias("r2_a"), F.max("r2_b").alias("r2_b"))
    )
