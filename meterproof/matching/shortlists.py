"""Select the best small subset of targets when the candidates do not fit in a single task.

A seeker whose targets are all in one tile is solved in that tile. Otherwise each tile computes its
own selection, and the targets of the best one become the seeker's shortlist. The next iteration
adds that shortlist to the candidates in all of the seeker's tiles, and this repeats until no tile
improves on it. The result is exact for problems in which any suboptimal selection can be improved
by a single additional target.
"""

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterproof.matching.tiles import (
    SEEKER,
    Tile,
    TileSearch,
    TileSize,
    materialize_inputs,
)
from meterproof.matching.vectors import MeterMatrix
from meterproof.operators.skew import skew_aware_join
from meterproof.sources.scratch import materialize


class Selection(NamedTuple):
    """A seeker's best selection from a set of candidate targets.

    Attributes:
        merit: Ranking key, compared lexicographically; higher is better.
        used: Row indices of the targets that the selection depends on.
        outcome: The fields of the result.
    """

    merit: list[int]
    used: list[int]
    outcome: dict


TargetSelector = Callable[[dict, MeterMatrix, np.ndarray], Selection]


def select_targets(
    seekers: DataFrame,
    targets: DataFrame,
    choose: TargetSelector,
    outcome_schema: str,
    n_months: int,
    size: TileSize,
    links: DataFrame | None = None,
) -> DataFrame:
    """Return each seeker's ``id`` and the outcome of its best selection across all its areas.

    ``choose(seeker, meters, is_offered)`` solves the problem for the meters in the ``is_offered``
    mask. In addition to its own columns, the seeker has ``outcome``, the result of its best
    selection so far or None, and ``tied``, the ids of the tile's targets that ``links`` pairs it
    with.
    """
    state_types = {
        "merit": "array<bigint>",
        "listed_ids": "array<bigint>",
        "listed_values": "array<double>",
        "outcome": f"struct<{outcome_schema}>",
    }
    schema = "id bigint, earlier array<bigint>, " + ", ".join(
        map(" ".join, state_types.items())
    )
    search = TileSearch(partial(_select_in_tile, choose), schema, n_months, size)
    initial_state = {
        name: F.lit(None).cast(dtype) for name, dtype in state_types.items()
    }
    sides = materialize_inputs(seekers.withColumns(initial_state), targets, links)
    converged = []
    while True:
        best = materialize(
            search.run_stored(sides)
            .groupBy("id")
            .agg(
                F.max_by(F.struct(*state_types), "merit").alias("best"),
                F.expr(
                    "count(*) = 1 OR nvl(max(merit) <= max(earlier), false) AS is_settled"
                ),
            )
            .select("id", "is_settled", "best.*")
        )
        converged.append(best.filter("is_settled").select("id", "outcome.*"))
        pending = best.filter("NOT is_settled").select("id", *state_types)
        if pending.isEmpty():
            return reduce(DataFrame.union, converged)
        active_seekers = (
            sides.filter(F.col("side") == SEEKER).drop(*state_types).join(pending, "id")
        )
        active_areas = active_seekers.select("area").distinct()
        targets_and_links = skew_aware_join(
            sides.filter(F.col("side") != SEEKER), active_areas, "area", "left_semi"
        )
        sides = materialize(active_seekers.unionByName(targets_and_links))


def _select_in_tile(choose: TargetSelector, tile: Tile) -> dict:
    seekers = [
        dict(zip(tile.seekers, values)) for values in zip(*tile.seekers.values())
    ]
    for seeker in seekers:
        link_indices = np.flatnonzero(tile.ties["id"] == seeker["id"])
        seeker["tied"] = [tile.ties["target_id"][i] for i in link_indices]
    with_shortlist = [seeker for seeker in seekers if seeker["listed_ids"] is not None]
    local_ids = tile.targets["id"]
    local_series = tile.targets["series"]
    ids = np.concatenate(
        [local_ids, *(seeker["listed_ids"] for seeker in with_shortlist)]
    )
    values = np.concatenate(
        [local_series.ravel(), *(seeker["listed_values"] for seeker in with_shortlist)]
    )
    ids, indices = np.unique(ids, return_index=True)
    meters = MeterMatrix(ids, values.reshape(-1, local_series.shape[1])[indices])
    is_local = indices < len(local_series)

    def get_candidate_mask(seeker: dict) -> np.ndarray:
        shortlist_ids = seeker["listed_ids"]
        return (
            is_local
            if shortlist_ids is None
            else is_local | np.isin(ids, shortlist_ids)
        )

    rank_keys, used_rows, outcomes = zip(
        *(choose(seeker, meters, get_candidate_mask(seeker)) for seeker in seekers)
    )
    return {
        "id": tile.seekers["id"],
        "earlier": tile.seekers["merit"],
        "merit": rank_keys,
        "listed_ids": [ids[rows] for rows in used_rows],
        "listed_values": [meters.series[rows].ravel() for rows in used_rows],
        "outcome": outcomes,
    }
