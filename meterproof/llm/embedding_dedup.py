"""Near-duplicate detection for embeddings using an inverted multi-index.

Identical vectors are collapsed into one point. Each point is assigned to one cell of the index and
probes as many of its nearest cells as the target recall requires. A pair is a candidate if either
point probes the other's cell, and is then verified in double precision. Tasks return link counts
and a spanning forest, never the pairs themselves.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterproof.llm.batches import list_array
from meterproof.llm.corpus import bounded_sample
from meterproof.llm.multi_index import MultiIndex, row_blocks
from meterproof.llm.shards import (
    bucket_count,
    find_skewed_buckets,
    explode_shards,
    assign_shards,
)
from meterproof.operators.graphs import connected_components, follow, union_edges
from meterproof.operators.skew import skew_aware_join
from meterproof.sources.scratch import materialize


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold and index training parameters.

    Codebooks are trained on at most ``sample_size`` vectors and sized for about ``points_per_cell``
    points per cell over the full table. Another ``n_queries`` vectors, capped at half the table,
    are held out. On these, the probe count must reach ``target_recall`` for both synthetic
    neighbours placed exactly at the threshold and true neighbours found by brute force over all
    rows. Each task compares about ``values_per_task`` vector components from each side.
    """

    threshold: float = 0.95
    target_recall: float = 0.98
    sample_size: int = 16_384
    n_queries: int = 1024
    points_per_cell: int = 32
    values_per_task: int = 1 << 21
    seed: int = 0


class FittedIndex(NamedTuple):
    """A trained index, the number of cells probed per point (``n_visits``) and measured recall."""

    index: MultiIndex
    n_visits: int
    recall: float


def embedding_duplicates(
    embeddings: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept, recall`` for each ``vec_id, embedding`` row.

    ``n_links`` counts the other rows found with cosine similarity at or above the threshold.
    ``component_id`` is the smallest ``vec_id`` in the connected component, which is the vector
    kept. ``recall`` is the recall of the vector's index against brute force, or null if the vector
    is not indexed. If brute force finds no links for the sampled vectors, it is measured on
    synthetic neighbours at the threshold instead.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked.
    Neither are vectors of different dimensions. Duplicate rows link to each other and get the same
    result. ``component_id`` is null only if every ``vec_id`` in the component is null. Other
    columns are ignored, and empty input gives an empty result.
    """
    vectors = embeddings.select(F.col("vec_id").cast("bigint"), valid_embedding())
    by_embedding = vectors.filter("embedding IS NOT NULL").groupBy("embedding")
    points = by_embedding.agg(
        F.count("*").alias("weight"), F.min("vec_id").alias("first_id")
    )
    points = materialize(points.withColumn("point", F.monotonically_increasing_id()))

    dim_counts = points.groupBy(F.size("embedding")).count().collect()
    links = [points.selectExpr("point", "weight AS n_links", "point AS root").limit(0)]
    recalls = []
    for dim, n_points in dim_counts:
        same_dim_points = points.filter(F.size("embedding") == dim)
        fitted = fit_index(same_dim_points, n_points, config)
        links.append(_link_similar_points(same_dim_points, n_points, fitted, config))
        recalls.append(f"{dim}, {fitted.recall}D")
    links = materialize(reduce(DataFrame.union, links))

    components = connected_components(
        links.selectExpr("point AS a", "root AS b").distinct()
    )
    degrees = links.groupBy("point").agg(F.sum("n_links").alias("n_links"))
    grouped = follow(points.withColumn("group", F.col("point")), "group", components)
    grouped = materialize(grouped.join(degrees, "point", "left"))
    min_ids = grouped.groupBy("group").agg(F.min("first_id").alias("name"))
    labelled = skew_aware_join(grouped, min_ids, "group").select(
        "embedding", "weight", "n_links", "name"
    )
    return skew_aware_join(vectors, labelled, "embedding", "left").selectExpr(
        "vec_id",
        "coalesce(weight - 1, 0) + coalesce(n_links, 0) AS n_links",
        "coalesce(name, vec_id) AS component_id",
        "vec_id <=> coalesce(name, vec_id) AS kept",
        f"map({', '.join(recalls) or '0, 1D'})[array_size(embedding)] AS recall",
    )


def valid_embedding() -> Column:
    """Return the ``embedding`` column if it is a finite, nonzero vector, else null."""
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    return F.when(is_finite & is_nonzero, F.col("embedding")).alias("embedding")


def fit_index(points: DataFrame, n_points: int, config: SearchConfig) -> FittedIndex:
    """Train an index and find the lowest probe count that reaches the target recall.

    ``points`` must be distinct, valid vectors of the same dimension. Recall is measured on held-out
    vectors, because training vectors lie far from their cell boundaries and need fewer probes than
    the rest of the table.
    """
    vectors = points.select("embedding")
    n_queries = min(config.n_queries, n_points // 2)
    n_sampled = config.sample_size + n_queries
    sample = bounded_sample(
        vectors, n_points, n_sampled, "embedding", config.seed
    ).toArrow()
    train_vectors, queries = np.split(unit_rows(sample), [len(sample) - n_queries])
    n_centroids = min(
        math.sqrt(n_points / config.points_per_cell), len(train_vectors) / 4
    )
    index = MultiIndex.fit(train_vectors, math.ceil(n_centroids))
    if index.n_cells == 1:
        return FittedIndex(index, 1, 1.0)

    synthetic = _sample_at_cosine(
        queries, config.threshold, np.random.default_rng(config.seed)
    )

    def synthetic_recall(n_probes: int) -> float:
        return _paired_recall(index, n_probes, queries, synthetic)

    def true_recall(n_probes: int) -> float:
        recall = measure_recall(points, index, n_probes, queries, config.threshold)
        return synthetic_recall(n_probes) if recall is None else recall

    n_probes = 1
    for recall_at in (synthetic_recall, true_recall):
        while (
            recall := recall_at(n_probes)
        ) < config.target_recall and n_probes < index.n_cells:
            n_probes = min(math.ceil(1.25 * n_probes), index.n_cells)
    return FittedIndex(index, n_probes, recall)


def measure_recall(
    points: DataFrame,
    index: MultiIndex,
    n_probes: int,
    queries: np.ndarray,
    threshold: float,
) -> float | None:
    """Return the fraction of the queries' links the index finds; None if brute force finds none."""
    query_probes = index.nearest_cells(queries, n_probes)

    def count_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for vectors in map(unit_rows, batches):
            for rows in row_blocks(len(vectors), len(queries)):
                linked = vectors[rows] @ queries.T >= threshold
                has_link = linked.any(axis=1)
                linked = linked[has_link]
                probes = index.nearest_cells(vectors[rows][has_link], n_probes)
                probed = (
                    _probed_cell_mask(probes, query_probes[:, 0])
                    | _probed_cell_mask(query_probes, probes[:, 0]).T
                )
                yield pa.record_batch(
                    {"links": [linked.sum()], "found": [(linked & probed).sum()]}
                )

    counts = points.select("embedding").mapInArrow(
        count_links, "links bigint, found bigint"
    )
    n_links, n_found = (n - len(queries) for n in counts.groupBy().sum().first())
    return n_found / n_links if n_links > 0 else None


def unit_rows(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return the ``embedding`` column as a matrix of L2-normalised float64 vectors."""
    embeddings = pa.chunked_array(rows["embedding"]).combine_chunks()
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _link_similar_points(
    points: DataFrame, n_points: int, fitted: FittedIndex, config: SearchConfig
) -> DataFrame:
    """Return ``point, n_links, root`` rows: partial link counts and spanning forest edges.

    A bucket is a contiguous range of cells. Skewed buckets are sharded, and each combination of a
    query shard and an indexed shard is compared in its own task.
    """
    index, n_probes, _ = fitted
    capacity = max(config.values_per_task // (2 * index.first.shape[1] + n_probes), 1)
    width = -(-index.n_cells // bucket_count(points, n_points * n_probes, capacity))
    codebooks_bc = points.sparkSession.sparkContext.broadcast(
        (index.first, index.second)
    )

    @F.arrow_udf("array<int>")
    def nearest_cells(embeddings: pa.Array) -> pa.Array:
        vectors = unit_rows(pa.table({"embedding": embeddings}))
        cells = MultiIndex(*codebooks_bc.value).nearest_cells(vectors, n_probes)
        return list_array(cells.ravel(), [n_probes] * len(cells))

    with_cells = materialize(points.withColumn("cells", nearest_cells("embedding")))
    base_cols = ["point", "weight", "embedding", "cells[0] AS home", "cells"]
    indexed = with_cells.selectExpr(
        *base_cols, f"cells[0] div {width} AS bucket", "true AS resides"
    )
    bucket_expr = (
        f"explode(array_distinct(transform(cells, c -> c div {width}))) AS bucket"
    )
    queries = with_cells.selectExpr(*base_cols, bucket_expr, "false AS resides")
    queries = queries.withColumn(
        "cells", F.expr(f"filter(cells, c -> c div {width} = bucket)")
    )
    bucketed = indexed.union(queries)
    bucketed = assign_shards(bucketed, find_skewed_buckets(bucketed, capacity), "point")
    tile_id = F.expr("if(resides, shard * n_shards + other, other * n_shards + shard)")
    tiles = bucketed.withColumn("other", explode_shards()).withColumn("tile", tile_id)
    return tiles.groupBy("bucket", "tile").applyInArrow(
        lambda tile: _verify_tile(tile, config.threshold),
        "point long, n_links long, root long",
    )


def _verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare the queries that probe each cell with the points indexed in that cell.

    If two points probe each other's cells, only the probe from the lower id counts the link.
    """
    vectors = unit_rows(tile)
    ids, weights, home_cells, is_indexed = (
        tile[name].to_numpy() for name in ("point", "weight", "home", "resides")
    )
    cells = tile["cells"].combine_chunks()
    row_idx = cells.value_parent_indices().to_numpy()
    flat_cells = cells.flatten().to_numpy()
    probes = np.flatnonzero(~is_indexed[row_idx])
    probes = probes[flat_cells[probes].argsort()]
    probed_cells = flat_cells[probes]
    indexed_rows = np.flatnonzero(is_indexed)
    indexed_rows = indexed_rows[home_cells[indexed_rows].argsort()]
    unique_cells, starts = np.unique(home_cells[indexed_rows], return_index=True)

    n_links = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for cell, members in zip(unique_cells, np.split(indexed_rows, starts[1:])):
        query_rows = row_idx[
            probes[slice(*probed_cells.searchsorted([cell, cell + 1]))]
        ]
        for queries in (
            query_rows[rows] for rows in row_blocks(len(query_rows), len(members))
        ):
            linked = vectors[queries] @ vectors[members].T >= threshold
            linked &= ids[queries, None] != ids[members]
            if not linked.any():
                continue
            member_probes = (
                cells.take(members).flatten().to_numpy().reshape(len(members), -1)
            )
            linked &= (ids[queries, None] < ids[members]) | ~_probed_cell_mask(
                member_probes, home_cells[queries]
            ).T
            n_links[queries] += linked @ weights[members]
            n_links[members] += weights[queries] @ linked
            query_idx, member_idx = np.nonzero(linked)
            roots = union_edges(
                roots, np.stack([queries[query_idx], members[member_idx]])
            )
    return pa.table({"point": ids, "n_links": n_links, "root": ids[roots]}).filter(
        n_links > 0
    )


def _probed_cell_mask(probes: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Return a boolean matrix whose ``[i, j]`` entry is true if ``probes[i]`` has ``cells[j]``."""
    unique_cells, inverse = np.unique(cells, return_inverse=True)
    row_idx, probe_idx = np.nonzero(np.isin(probes, unique_cells))
    mask = np.zeros((len(probes), len(unique_cells)), bool)
    mask[row_idx, unique_cells.searchsorted(probes[row_idx, probe_idx])] = True
    return mask[:, inverse]


def _paired_recall(
    index: MultiIndex, n_probes: int, a: np.ndarray, b: np.ndarray
) -> float:
    """Return the fraction of pairs ``a[i], b[i]`` where either vector probes the other's cell."""
    probes_a = index.nearest_cells(a, n_probes)
    probes_b = index.nearest_cells(b, n_probes)
    return (
        ((probes_a == probes_b[:, :1]) | (probes_b == probes_a[:, :1]))
        .any(axis=1)
        .mean()
    )


def _sample_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, sample a random unit vector with the given cosine similarity to it."""
    noise = rng.standard_normal(vectors.shape)
    noise -= (noise * vectors).sum(axis=1, keepdims=True) * vectors
    noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
    return cosine * vectors + math.sqrt(1 - cosine**2) * noise
