"""Greedy one-to-one matching of doubtful plants to replacement meters, best pair first."""

from collections.abc import Iterator
from dataclasses import replace
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterproof.functions.stats import CONFIRMED, RANK_DECIMALS
from meterproof.matching.candidates import find_best_candidates
from meterproof.matching.counties import Counties
from meterproof.matching.tiles import TileSize
from meterproof.operators.skew import skew_aware_join
from meterproof.sources.scratch import materialize

INITIAL_DEPTH = 64
METERS_PER_BLOCK = 20_000


def rematch(
    counties: Counties,
    threshold: float,
    size: TileSize = TileSize(),
    depth: int = INITIAL_DEPTH,
    meters_per_block: int = METERS_PER_BLOCK,
) -> DataFrame:
    """Match doubtful plants to meters that pass the threshold and have no confirmed plant.

    Each plant starts with its top ``depth`` candidates. Lower-ranked candidates cannot affect a
    plant that is matched to one of these, so the result is exact unless a plant with a full
    candidate list remains unmatched. In that case the matching is retried with a larger depth.
    """
    counties = counties.stored("plants", "meters")
    confirmed = counties.plants.filter(F.col("verdict") == CONFIRMED).select(
        "plant_code"
    )
    confirmed_meters = (
        skew_aware_join(counties.links, confirmed, "plant_code")
        .select("location_id")
        .distinct()
    )
    available = replace(
        counties,
        meters=counties.meters.join(confirmed_meters, "location_id", "left_anti"),
    )
    blocks = _assign_meter_blocks(counties.areas, meters_per_block)
    while True:
        candidates = find_best_candidates(available, depth, threshold, size)
        pairs = materialize(candidates.join(blocks, "location_id"))
        matched = greedy_match(pairs)
        at_depth_limit = pairs.filter(F.col("place") == depth)
        if at_depth_limit.join(matched, "plant_code", "left_anti").isEmpty():
            return matched.select("plant_code", "location_id", "n_months", "r")
        depth *= 4


def _assign_meter_blocks(areas: DataFrame, meters_per_block: int) -> DataFrame:
    """Return ``location_id, block``, with one block per county or several for a large county."""
    block_counts = areas.groupBy("area").agg(
        F.ceil(F.count("*") / meters_per_block).alias("n_blocks")
    )
    block = "xxhash64(area, pmod(xxhash64(location_id), n_blocks)) AS block"
    return skew_aware_join(areas, block_counts, "area").selectExpr("location_id", block)


def greedy_match(pairs: DataFrame) -> DataFrame:
    """Return the pairs a sequential greedy scan by descending ``r`` would match, block by block.

    All pairs of a meter must be in the same ``block``. Each block scans its own pairs and defers
    those that depend on a plant's result in another block. The best deferred pair can always be
    resolved in the next iteration, and because few plants span blocks, few iterations are needed.
    """
    order = [F.round("r", RANK_DECIMALS).desc(), "plant_code", "location_id"]
    running_window = Window.partitionBy("plant_code").orderBy(*order)
    is_local = F.min("block").over(running_window) == F.max("block").over(
        running_window
    )
    matches = [pairs.limit(0)]
    while not pairs.isEmpty():
        flagged = pairs.withColumn("is_local", is_local)
        sorted_pairs = flagged.repartition("block").sortWithinPartitions(
            "block", *order
        )
        matched = materialize(
            sorted_pairs.mapInArrow(_greedy_match_blocks, flagged.schema).drop(
                "is_local"
            )
        )
        matches.append(matched)
        remaining_pairs = pairs.join(matched, "plant_code", "left_anti")
        pairs = materialize(remaining_pairs.join(matched, "location_id", "left_anti"))
    return reduce(DataFrame.unionByName, matches)


def _greedy_match_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current_block = None
    matched = set()
    deferred = set()
    for batch in batches:
        mask = []
        columns = (
            batch[n].to_pylist()
            for n in ("block", "plant_code", "location_id", "is_local")
        )
        for block, plant, meter, is_local in zip(*columns):
            if block != current_block:
                current_block = block
                matched = set()
                deferred = set()
            endpoints = {("plant", plant), ("meter", meter)}
            is_available = matched.isdisjoint(endpoints)
            is_match = is_available and is_local and deferred.isdisjoint(endpoints)
            if is_available:
                (matched if is_match else deferred).update(endpoints)
            mask.append(is_match)
        yield batch.filter(pa.array(mask, pa.bool_()))
