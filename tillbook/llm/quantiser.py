"""Product quantiser for an inverted multi-index, with one codebook for each half of a vector.

A cell is a pair of centroids. The distance from a query to a centroid is their negative inner
product, so the distance to a cell is the sum over both halves (Babenko and Lempitsky, 2012).
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 15
_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Quantiser:
    """Cell `i * len(second) + j` holds the vectors nearest to `first[i]` and `second[j]`."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int) -> "Quantiser":
        halves = np.split(sample, [sample.shape[1] // 2], axis=1)
        return cls(*(_fit_k_means(half, num_centroids) for half in halves))

    @property
    def cells(self) -> int:
        return len(self.first) * len(self.second)

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        first_half, second_half = np.split(vectors, [self.first.shape[1]], axis=1)
        return _find_nearest_centroids(first_half, self.first) * len(
            self.second
        ) + _find_nearest_centroids(second_half, self.second)

    def distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances from each half of `query` to the centroids in its codebook."""
        split_index = self.first.shape[1]
        return -(self.first @ query[:split_index]), -(self.second @ query[split_index:])

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield cell ids by ascending distance. The heap holds only the search frontier."""
        first_dists, second_dists = self.distances(query)
        rows = np.argsort(first_dists)
        columns = np.argsort(second_dists)
        row_dists = first_dists[rows].tolist()
        column_dists = second_dists[columns].tolist()
        rows = (rows * len(self.second)).tolist()
        columns = columns.tolist()
        frontier = [(row_dists[0] + column_dists[0], 0, 0)]
        while frontier:
            _, row, column = heapq.heappop(frontier)
            yield rows[row] + columns[column]
            if column + 1 < len(column_dists):
                heapq.heappush(
                    frontier,
                    (row_dists[row] + column_dists[column + 1], row, column + 1),
                )
            if column == 0 and row + 1 < len(row_dists):
                heapq.heappush(
                    frontier, (row_dists[row + 1] + column_dists[0], row + 1, 0)
                )


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    batches = np.array_split(points, len(points) // _BATCH_SIZE + 1)
    return np.concatenate(
        [(batch @ centroids.T - half_sq_norms).argmax(axis=1) for batch in batches]
    )


def _fit_k_means(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm, seeded with distinct points. Empty clusters keep their centroids."""
    centroids = np.random.default_rng(0).permutation(np.unique(points, axis=0))[
        :num_centroids
    ]
    for _ in range(_LLOYD_ITERATIONS):
        labels = _find_nearest_centroids(points, centroids)
        order = np.argsort(labels, kind="stable")
        cluster_ids, starts, sizes = np.unique(
            labels[order], return_index=True, return_counts=True
        )
        centroids[cluster_ids] = np.add.reduceat(points[order], starts) / sizes[:, None]
    return centroids
