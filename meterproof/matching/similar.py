"""Find the meter, in any county, whose deliveries correlate best with each plant's reports.

The correlation of two series is their cosine similarity after centring. Locality-sensitive hashing
(LSH) with random hyperplanes (Charikar, Similarity estimation techniques from rounding algorithms,
2002) therefore puts well-correlated series in the same bucket, and only series that share a bucket
are compared. Buckets are searched in tiles because seasonal series are skewed towards a few of
them. Each split of one side of a bucket replicates the other side in the shuffle, so tiles are as
large as a task can hold, and the matrix product is computed in batches.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterproof.functions.stats import RANK_DECIMALS
from meterproof.matching.tiles import Tile, TileSearch, TileSize
from meterproof.matching.vectors import to_matrix
from meterproof.settings import DateWindow

MIN_CORRELATION = 0.9
RECALL = 0.98
METERS_PER_BUCKET = 2048
MIN_BITS = 8
PAIRS_PER_BATCH = 2048 * 2048


@dataclass(frozen=True)
class Hashing:
    """LSH with ``n_tables`` independent hash tables of ``n_bits`` random hyperplanes each."""

    n_bits: int
    n_tables: int

    @classmethod
    def sized_for(
        cls, n_meters: int, bucket_size: int = METERS_PER_BUCKET
    ) -> "Hashing":
        """Cap the mean bucket size, using enough tables for ``RECALL`` at ``MIN_CORRELATION``."""
        n_bits = max(MIN_BITS, (n_meters // bucket_size).bit_length())
        collision_prob = (1 - math.acos(MIN_CORRELATION) / math.pi) ** n_bits
        return cls(
            n_bits, math.ceil(math.log(1 - RECALL) / math.log(1 - collision_prob))
        )

    def buckets(self, series_col: str, n_months: int, seed: int) -> Column:
        """Return an array of bucket ids, one per table. It is empty for a constant series."""

        @F.arrow_udf("array<bigint>")
        def hash_series(column: pa.Array) -> pa.Array:
            shape = (self.n_tables, self.n_bits, n_months)
            planes = np.random.default_rng(seed % 2**64).standard_normal(shape)
            unit_vectors = _normalize_rows(to_matrix(column, n_months))
            has_variance = unit_vectors.any(axis=1)
            sign_bits = np.inner(unit_vectors[has_variance], planes) > 0
            table_prefixes = np.arange(self.n_tables) << self.n_bits
            bucket_ids = table_prefixes + sign_bits @ (1 << np.arange(self.n_bits))
            offsets = np.append(0, has_variance.cumsum() * self.n_tables).astype(
                np.int32
            )
            return pa.ListArray.from_arrays(offsets, bucket_ids.ravel())

        return hash_series(series_col)


def _normalize_rows(series: np.ndarray) -> np.ndarray:
    """Fill missing months with 0, then centre and L2-normalize each row. Constant rows become 0."""
    values = np.nan_to_num(series, posinf=0, neginf=0)
    values = values - values[:, :1]
    centred = values - values.mean(axis=1, keepdims=True)
    norms = np.linalg.norm(centred, axis=1, keepdims=True)
    return np.divide(centred, norms, out=np.zeros_like(centred), where=norms > 0)


def _to_dense_array(series_col: str, n_months: int) -> Column:
    """Convert a series to one value per month, which takes a quarter of the space in a row."""

    @F.arrow_udf("array<double>")
    def densify(column: pa.Array) -> pa.Array:
        values = to_matrix(column, n_months).ravel()
        offsets = np.arange(0, values.size + 1, n_months, dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, values)

    return densify(series_col)


def _find_most_correlated(
    seekers: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index of each seeker's most correlated target, and that correlation."""
    seekers = _normalize_rows(seekers)
    targets = _normalize_rows(targets)
    best_indices = np.empty(len(seekers), dtype=np.intp)
    r = np.empty(len(seekers))
    batch_size = max(PAIRS_PER_BATCH // len(targets), 1)
    buffer = np.empty((min(batch_size, len(seekers)), len(targets)))
    for start in range(0, len(seekers), batch_size):
        rows = slice(start, start + batch_size)
        correlations = np.matmul(seekers[rows], targets.T, out=buffer[: len(r[rows])])
        r[rows] = np.minimum(correlations.max(axis=1), 1)
        best_indices[rows] = (correlations >= r[rows, None]).argmax(axis=1)
    return best_indices, r


def find_best_matches(
    reports: DataFrame,
    meters: DataFrame,
    window: DateWindow,
    hashing: Hashing,
    seed: int,
    size: TileSize = TileSize(65_536, 65_536),
) -> DataFrame:
    """Return ``plant_code, location_id, r`` for plants with complete reports and a close match.

    The search is approximate and may miss the best meter, but ``r`` is exact for the returned pair.
    """
    n_months = window.n_months

    def search_tile(tile: Tile) -> dict:
        best_indices, r = _find_most_correlated(
            np.stack(tile.seekers["values"]), np.stack(tile.targets["values"])
        )
        is_match = r >= MIN_CORRELATION
        return {
            "plant_code": tile.seekers["id"][is_match],
            "location_id": tile.targets["id"][best_indices[is_match]],
            "r": r[is_match],
        }

    def explode_buckets(df: DataFrame, id_col: str) -> DataFrame:
        buckets = hashing.buckets("series", n_months, seed)
        values = _to_dense_array("series", n_months)
        hashed = df.select(
            buckets.alias("areas"), F.col(id_col).alias("id"), values.alias("values")
        )
        exploded = hashed.selectExpr("explode_outer(areas) AS area", "id", "values")
        return exploded.filter("area IS NOT NULL")

    complete_reports = reports.withColumnRenamed("reported", "series").filter(
        F.size("series") == n_months
    )
    rank_key = f"struct(round(r, {RANK_DECIMALS}), -location_id)"
    return (
        TileSearch(
            search_tile,
            "plant_code bigint, location_id bigint, r double",
            n_months,
            size,
        )
        .run(
            explode_buckets(complete_reports, "plant_code"),
            explode_buckets(meters, "location_id"),
        )
        .groupBy("plant_code")
        .agg(F.expr(f"max_by(struct(location_id, r), {rank_key}) AS best"))
        .select("plant_code", "best.*")
    )
