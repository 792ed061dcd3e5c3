"""An inverted multi-index over unit vectors (Babenko and Lempitsky, 2012)."""

from dataclasses import dataclass

import numpy as np

KMEANS_ITERATIONS = 8
VALUES_PER_BLOCK = 1 << 21


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks, one per half of the dimensions. A cell is a pair of centroids, one from each."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> "MultiIndex":
        """Run k-means on each subspace. ``sample`` must be shuffled and have at least ``n_centroids`` rows."""
        return cls(
            *(
                _k_means(subvectors, n_centroids)
                for subvectors in _split_subvectors(sample)
            )
        )

    @property
    def n_cells(self) -> int:
        return len(self.first) * len(self.second)

    def nearest_cells(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return each vector's ``n_probes`` nearest cells by distance, starting with its assigned cell."""
        blocks = row_blocks(len(vectors), len(self.first))
        return np.concatenate(
            [self._traverse(vectors[rows], n_probes) for rows in blocks]
        )

    def _traverse(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Run the multi-sequence algorithm, vectorised over all input vectors.

        With both codebooks sorted by distance, the visited cells form a prefix of each row of the
        cell grid. The frontier tracks each row's next unvisited cell, and the nearest is visited next.
        """
        dists = [
            _distances(*pair)
            for pair in zip(_split_subvectors(vectors), (self.first, self.second))
        ]
        rows, columns = (
            dist.argsort(axis=1, stable=True)[:, :n_probes] for dist in dists
        )
        row_dists, column_dists = map(
            np.take_along_axis, dists, (rows, columns), (1, 1)
        )
        column_dists = np.pad(column_dists, [(0, 0), (0, 1)], constant_values=np.inf)
        frontier = row_dists + column_dists[:, :1]
        next_column = np.zeros_like(rows)
        vector_idx = np.arange(len(vectors))
        cells = np.empty((len(vectors), n_probes), np.int32)
        for probe in range(n_probes):
            row = frontier[:, : probe + 1].argmin(axis=1)
            column = next_column[vector_idx, row]
            cells[:, probe] = (
                rows[vector_idx, row] * len(self.second) + columns[vector_idx, column]
            )
            next_column[vector_idx, row] = column + 1
            frontier[vector_idx, row] = (
                row_dists[vector_idx, row] + column_dists[vector_idx, column + 1]
            )
        return cells


def row_blocks(n_rows: int, n_columns: int) -> list[slice]:
    """Return row slices that split a matrix into blocks of about ``VALUES_PER_BLOCK`` values."""
    block_rows = max(VALUES_PER_BLOCK // max(n_columns, 1), 1)
    return [
        slice(start, start + block_rows)
        for start in range(0, max(n_rows, 1), block_rows)
    ]


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=1)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances to the centroids, minus each point's squared norm."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _k_means(points: np.ndarray, n_centroids: int) -> np.ndarray:
    centroids = points[:n_centroids].copy()
    for _ in range(KMEANS_ITERATIONS):
        blocks = row_blocks(len(points), n_centroids)
        nearest = np.concatenate(
            [_distances(points[b], centroids).argmin(axis=1) for b in blocks]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(nearest, minlength=n_centroids)
        np.add.at(sums, nearest, points)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids
