"""Fixity audit of WARC archive replicas using Merkle trees.

A file's leaves are the hashes of its stored records. The next level hashes, in order, the records
that start within one offset range, and each higher level hashes a group of adjacent ranges. Because
the tree structure depends on offsets, corruption that merges or splits records changes only the
ancestors of the affected leaves.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterproof.llm.warc import read_warc
from meterproof.sources.scratch import materialize

RANGE_BYTES = 256 * 1024
FANOUT = 32


@dataclass(frozen=True)
class MerkleForest:
    """Merkle trees for all files in all replicas, with one table per level, leaves first.

    Each node is a ``replica, file, node, sha256`` row. A leaf's node ID is its offset, and
    ``spans[n]`` consecutive IDs at level ``n`` share a parent.
    """

    replicas: list[str]
    levels: list[DataFrame]
    spans: list[int]

    def roots(self) -> DataFrame:
        """Return ``replica, file, root``, where ``root`` is the hex-encoded root hash."""
        return self.levels[-1].selectExpr(
            "replica", "file", "lower(hex(sha256)) AS root"
        )


def hash_replicas(
    spark: SparkSession,
    replica_dirs: Mapping[str, str],
    range_bytes: int = RANGE_BYTES,
    fanout: int = FANOUT,
) -> MerkleForest:
    """Scan each replica's directory once and build a Merkle tree for each file.

    A node with a single child inherits that child's hash, so a root does not depend on other files.
    """
    if fanout < 2 or range_bytes < 1:
        raise ValueError(
            "a tree needs a fanout of 2 or more, and ranges of a byte or more"
        )
    scans = (
        read_warc(spark, replica_dir, blocks=False).withColumn("replica", F.lit(name))
        for name, replica_dir in replica_dirs.items()
    )
    leaves = materialize(
        reduce(DataFrame.union, scans).withColumnRenamed("offset", "node")
    )
    levels = [leaves]
    spans = []
    max_node_id = leaves.agg(F.max("node")).first()[0] or 0
    sorted_children = "array_sort(collect_list(struct(node, sha256)))"
    serialized_children = (
        f"transform({sorted_children}, child -> child.node || ':' || hex(child.sha256))"
    )
    digest_expr = f"if(count(*) = 1, max(sha256), unhex(sha2(array_join({serialized_children}, ','), 256)))"
    while max_node_id:
        spans.append(fanout if spans else range_bytes)
        by_parent = levels[-1].groupBy(
            "replica", "file", F.expr(f"node div {spans[-1]} AS parent")
        )
        parents = by_parent.agg(F.expr(f"{digest_expr} AS sha256")).withColumnRenamed(
            "parent", "node"
        )
        levels.append(materialize(parents))
        max_node_id //= spans[-1]
    return MerkleForest(list(replica_dirs), levels, spans)


def audit(forest: MerkleForest) -> DataFrame:
    """Compare replicas and return ``replica, file, status, offset, length, record_id, url``.

    The comparison starts at the roots and descends only into nodes on which the replicas disagree.
    At each offset, the expected record is the readable one held by the most replicas, with ties
    going to the replica listed first. A replica that differs is reported as ``altered``,
    ``unreadable`` or ``missing``, and the row identifies the expected record. If no record is
    expected, because more replicas have none, any record present is ``unexpected``. Bytes inserted
    or deleted in the middle of a file shift all later records, so those are reported too.

    A file replica with no findings gets one ``intact`` row. Corruption that is identical in all
    replicas cannot be detected, and an empty archive produces an empty result.
    """
    n_replicas = len(forest.replicas)
    nodes = forest.levels[-1]
    for children, span in zip(forest.levels[-2::-1], forest.spans[::-1]):
        parents = materialize(
            _find_mismatched_nodes(nodes, n_replicas).selectExpr(
                "file", "node AS parent"
            )
        )
        nodes = children.withColumn("parent", F.expr(f"node div {span}"))
        nodes = nodes.join(parents, ["file", "parent"], "left_semi")
    findings = materialize(
        _build_findings(_find_mismatched_nodes(nodes, n_replicas), forest.replicas)
    )
    intact_files = forest.roots().join(findings, ["replica", "file"], "left_anti")
    intact_rows = intact_files.selectExpr("replica", "file", "'intact' AS status")
    return findings.unionByName(intact_rows, allowMissingColumns=True)


def _find_mismatched_nodes(nodes: DataFrame, n_replicas: int) -> DataFrame:
    """Return ``file, node, copies`` for nodes that are missing from a replica or differ in hash."""
    compared = nodes.groupBy("file", "node").agg(
        F.expr(f"count(*) < {n_replicas} OR min(sha256) <> max(sha256) AS is_disputed"),
        F.collect_list(F.struct("*")).alias("copies"),
    )
    return compared.filter("is_disputed").drop("is_disputed")


def _build_findings(leaves: DataFrame, replicas: list[str]) -> DataFrame:
    replica_names = F.lit(replicas)

    def rank_copy(copy):
        votes = F.size(
            F.filter("copies", lambda other: other["sha256"] == copy["sha256"])
        )
        priority = -F.array_position(replica_names, copy["replica"])
        return F.struct(
            votes.alias("votes"), priority.alias("seniority"), copy.alias("copy")
        )

    missing_replicas = F.array_except(replica_names, "copies.replica")
    missing_rank = F.struct(
        F.size(missing_replicas).alias("votes"),
        (-F.array_position(replica_names, F.get(missing_replicas, 0))).alias(
            "seniority"
        ),
    )
    top_ranked = F.array_max(
        F.transform(F.filter("copies", lambda copy: copy["readable"]), rank_copy)
    )
    expected_record = F.when(
        F.struct("best.votes", "best.seniority") > missing_rank, F.col("best.copy")
    )
    status_expr = """CASE WHEN own IS NULL THEN 'missing' WHEN NOT own.readable THEN 'unreadable'
        WHEN right IS NULL THEN 'unexpected' ELSE 'altered' END AS status"""
    return (
        leaves.withColumn("best", top_ranked)
        .select(
            "file",
            "node",
            "copies",
            expected_record.alias("right"),
            F.explode(replica_names).alias("replica"),
        )
        .withColumn(
            "own", F.expr("get(filter(copies, copy -> copy.replica = replica), 0)")
        )
        .filter("NOT own.sha256 <=> right.sha256")
        .withColumn("record", F.coalesce("right", "own"))
        .selectExpr("replica", "file", status_expr, "node AS offset", "record")
        .select("*", "record.length", "record.record_id", "record.url")
        .drop("record")
    )
