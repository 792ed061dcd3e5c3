"""Connected components of a graph represented as an edge list."""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterproof.operators.skew import skew_aware_join
from meterproof.sources.scratch import materialize

BATCHES_PER_CHUNK = 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``vertex, leader`` for edge endpoints ``a`` and ``b``, with one leader per component.

    Uses randomized contraction (Bögeholz, Brand and Todor, In-database connected component
    analysis, 2020): each vertex gets a pseudorandom hash and merges into the lowest-hash vertex in
    its neighborhood, so even a long chain takes only logarithmically many iterations. The
    neighborhood is extended to all vertices connected within the same chunk of edges, which
    resolves most small components in one iteration.
    """
    edges = materialize(edges.filter("a <> b"))
    labels = edges.selectExpr("a AS vertex", "a AS leader").limit(0)
    for iteration in count():
        if edges.isEmpty():
            return labels
        hashed = edges.selectExpr(
            "a", "b", f"xxhash64(a, {iteration})", f"xxhash64(b, {iteration})"
        )
        leaders = materialize(
            hashed.mapInArrow(_find_chunk_roots, "vertex bigint, leader bigint")
            .groupBy("vertex")
            .agg(F.expr(f"min_by(leader, xxhash64(leader, {iteration})) AS leader"))
        )
        labels = (
            leaders
            if iteration == 0
            else materialize(follow(labels, "leader", leaders))
        )
        contracted = follow(follow(edges, "a", leaders), "b", leaders).filter("a <> b")
        undirected = contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        edges = materialize(undirected.distinct())


def follow(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each vertex in ``column`` with its leader, if it has one."""
    leader_lookup = leaders.selectExpr(f"vertex AS {column}", "leader AS next")
    joined = skew_aware_join(df, leader_lookup, column, "left")
    return joined.withColumn(column, F.coalesce("next", column)).drop("next")


def union_edges(roots: np.ndarray, endpoints: np.ndarray) -> np.ndarray:
    """Add edges to a task-local union-find and return each vertex's lowest connected vertex.

    ``roots`` is the current mapping, initially ``arange(n)``. ``endpoints`` has a column per edge.
    """
    while np.any((edge_roots := roots[endpoints])[0] != edge_roots[1]):
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while np.any(roots != roots[roots]):
            roots = roots[roots]
    return roots


def _find_chunk_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each vertex to the lowest-hash vertex connected to it within a chunk of edges."""
    while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
        a, b, hash_a, hash_b = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        vertices, first_index, endpoints = np.unique(
            [a, b], return_index=True, return_inverse=True
        )
        by_hash = np.concatenate([hash_a, hash_b])[first_index].argsort()
        roots = union_edges(
            np.arange(len(vertices)), by_hash.argsort()[endpoints.reshape(2, -1)]
        )
        yield pa.record_batch(
            {"vertex": vertices[by_hash], "leader": vertices[by_hash[roots]]}
        )
