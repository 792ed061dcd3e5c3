"""Compare every seeker (query row) with every target in its area, without a cross join.

Each side of an area is hash-partitioned into blocks, and each pair of blocks forms a tile. Tiles
are distributed across the cluster, and a task emits only its tile's results, such as the top three
matches. The search is exhaustive, but pairs are never shuffled and task size does not grow with
the size of the area.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterproof.matching.vectors import SERIES_TYPE, to_matrix
from meterproof.operators.skew import Lookup, can_broadcast, estimate_heavy_task_count
from meterproof.sources.scratch import materialize

# Most areas are tiny, so batch them into bundles to amortize the fixed cost of each Python call.
BUNDLES_PER_TASK = 8

SEEKER, TARGET, TIE = SIDES = range(3)


@dataclass(frozen=True)
class TileSize:
    """Approximate maximum number of rows per tile for each side."""

    seekers: int = 512
    targets: int = 2048


class Tile(NamedTuple):
    """Both sides as arrays keyed by column name and sorted by ``id``. Series columns are matrices.

    ``ties`` holds the seeker's ``id`` and the ``target_id`` of each linked pair in this tile.
    """

    seekers: dict[str, np.ndarray]
    targets: dict[str, np.ndarray]
    ties: dict[str, np.ndarray]
    is_whole_area: bool


@dataclass(frozen=True)
class TileSearch:
    """A per-tile search function that returns the columns of ``schema``, with its input layout."""

    search: Callable[[Tile], Mapping[str, Sequence]]
    schema: str
    n_months: int
    size: TileSize

    def run(self, seekers: DataFrame, targets: DataFrame) -> DataFrame:
        """Search every tile. Both sides need an ``area`` and an ``id`` that is unique within it."""
        return self.run_stored(materialize_inputs(seekers, targets))

    def run_stored(self, sides: DataFrame) -> DataFrame:
        """Like :meth:`run`, but take the result of :func:`materialize_inputs`."""
        result_type = StructType.fromDDL(self.schema)
        series_cols = {name for name, dtype in sides.dtypes if dtype == SERIES_TYPE}
        search = self.search
        n_months = self.n_months
        arrow_schema = to_arrow_schema(result_type)

        def search_bundle(bundle: pa.Table) -> pa.Table:
            results = map(search, _unpack_tiles(bundle, series_cols, n_months))
            batches = [
                pa.record_batch(columns, schema=arrow_schema) for columns in results
            ]
            return pa.Table.from_batches(batches, arrow_schema).combine_chunks()

        n_tasks = estimate_heavy_task_count(sides)
        n_bundles = n_tasks * BUNDLES_PER_TASK
        bundle_key = f"if(is_whole_area, pmod(xxhash64(area), {n_bundles}), xxhash64(area, tile))"
        replicated = _deal(sides, self.size).withColumn("bundle", F.expr(bundle_key))
        partitioned = replicated.repartition(n_tasks, "bundle")
        return partitioned.groupBy("bundle").applyInArrow(search_bundle, result_type)


def materialize_inputs(
    seekers: DataFrame, targets: DataFrame, links: DataFrame | None = None
) -> DataFrame:
    """Union the inputs and materialize them in one job, so that common upstream work is shared.

    ``links`` (``area, id, target_id``) identifies linked pairs. Each link is routed only to the
    tile that contains both its seeker and its target.
    """
    inputs = zip(SIDES, (seekers, targets, links))
    tagged_dfs = (
        df.withColumn("side", F.lit(side)) for side, df in inputs if df is not None
    )
    return materialize(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)
    )


def _deal(sides: DataFrame, size: TileSize) -> DataFrame:
    """Replicate each record to every ``tile`` in its row or column of the area's grid."""
    grids = (
        sides.groupBy("area")
        .agg(
            F.expr(f"ceil(count_if(side = {SEEKER}) / {size.seekers}) AS height"),
            F.expr(f"ceil(count_if(side = {TARGET}) / {size.targets}) AS width"),
        )
        .where("height > 0 AND width > 0")
    )
    if not can_broadcast(sides):
        grids = materialize(grids)
    other_blocks = "sequence(0L, if(is_target, height, width) - 1)"
    if "target_id" in sides.columns:
        other_blocks = (
            f"if(side = {TIE}, array(pmod(xxhash64(target_id), width)), {other_blocks})"
        )
    tile_id = "if(is_target, other_block * width + own_block, own_block * width + other_block)"
    return (
        Lookup.of(grids, "area", bound=grids)
        .join_rows(sides)
        .withColumn("is_target", F.col("side") == TARGET)
        .selectExpr(
            "*",
            "pmod(xxhash64(id), if(is_target, width, height)) AS own_block",
            f"explode({other_blocks}) AS other_block",
        )
        .selectExpr(
            *sides.columns, f"{tile_id} AS tile", "height * width = 1 AS is_whole_area"
        )
    )


def _unpack_tiles(bundle: pa.Table, series: set[str], n_months: int) -> Iterator[Tile]:
    """Yield the tiles of a bundle that have both seekers and targets."""

    def to_array(name: str) -> np.ndarray:
        column = bundle[name]
        if name in series:
            return to_matrix(column, n_months)
        if column.null_count and pa.types.is_integer(column.type):
            return np.array(column.to_pylist(), dtype=object)
        return column.to_numpy()

    bundle = bundle.sort_by([(name, "ascending") for name in ("area", "tile", "id")])
    columns = {name: to_array(name) for name in bundle.column_names}
    area = columns["area"]
    tile = columns["tile"]
    row_sides = columns["side"]
    boundaries = np.flatnonzero((area[1:] != area[:-1]) | (tile[1:] != tile[:-1])) + 1
    for rows in np.split(np.arange(bundle.num_rows), boundaries):
        rows_by_side = [rows[row_sides[rows] == side] for side in SIDES]
        if len(rows_by_side[SEEKER]) and len(rows_by_side[TARGET]):
            sides = (
                {name: values[side_rows] for name, values in columns.items()}
                for side_rows in rows_by_side
            )
            yield Tile(*sides, bool(columns["is_whole_area"][rows[0]]))
