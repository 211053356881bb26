"""Cell grid for an inverted multi-index. Each cell pairs two centroids, one per subvector.

The index and its traversal follow Babenko and Lempitsky, "The Inverted Multi-Index". Because this
is a maximum inner product search, subvector-to-centroid distance is the negated inner product.
"""

from dataclasses import dataclass
from heapq import heappop, heappush, heapreplace

import numpy as np

K_MEANS_ITERATIONS = 12
ASSIGNMENT_BATCH_SIZE = 4096


@dataclass(frozen=True)
class CellGrid:
    """Two codebooks of ``side`` centroids each. Centroids i and j map to cell ``i * side + j``."""

    codebooks: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int, seed: int) -> "CellGrid":
        rng = np.random.default_rng(seed)
        return cls(
            tuple(
                _fit_k_means(subvectors, num_centroids, rng)
                for subvectors in _split_subvectors(sample)
            )
        )

    @property
    def side(self) -> int:
        return len(self.codebooks[0])

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        row_ids, column_ids = map(
            _assign_to_centroids, _split_subvectors(vectors), self.codebooks
        )
        return row_ids * self.side + column_ids

    def distances(self, query: np.ndarray) -> list[np.ndarray]:
        """Return the distances from each query subvector to the centroids in its codebook."""
        return [
            -(codebook @ subvector)
            for subvector, codebook in zip(_split_subvectors(query), self.codebooks)
        ]

    def traverse(
        self, query: np.ndarray, cell_sizes: list[int], candidate_budget: int
    ) -> list[int]:
        """Return non-empty cells by ascending total distance until ``candidate_budget`` is reached.

        Both codebooks are sorted by distance, and the heap holds only the next cell of each row
        reached so far, so the cost scales with the cells visited rather than the grid size.
        """
        row_distances, column_distances = self.distances(query)
        rows = np.argsort(row_distances)
        columns = np.argsort(column_distances)
        row_distances = row_distances[rows].tolist()
        column_distances = column_distances[columns].tolist()
        rows = (rows * self.side).tolist()
        columns = columns.tolist()
        last_index = self.side - 1

        heap = [(row_distances[0] + column_distances[0], 0, 0)]
        visited = []
        while heap and candidate_budget > 0:
            _, row, column = heap[0]
            if column < last_index:
                heapreplace(
                    heap,
                    (
                        row_distances[row] + column_distances[column + 1],
                        row,
                        column + 1,
                    ),
                )
            else:
                heappop(heap)
            if column == 0 and row < last_index:
                heappush(
                    heap, (row_distances[row + 1] + column_distances[0], row + 1, 0)
                )
            cell = rows[row] + columns[column]
            if cell_sizes[cell]:
                visited.append(cell)
                candidate_budget -= cell_sizes[cell]
        return visited

    def entries_to_reach(
        self, query: np.ndarray, cell_sizes: np.ndarray, cells: np.ndarray
    ) -> list[int]:
        """Return the candidate budget that ``traverse`` needs to reach each of ``cells``."""
        cell_distances = np.add.outer(*self.distances(query)).ravel()
        return [
            int(
                cell_sizes @ (cell_distances <= cell_distances[cell])
                - cell_sizes[cell]
                + 1
            )
            for cell in cells
        ]


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


def _assign_to_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids * centroids).sum(axis=1) / 2
    batches = np.array_split(points, len(points) // ASSIGNMENT_BATCH_SIZE + 1)
    return np.concatenate(
        [(batch @ centroids.T - half_squared_norms).argmax(axis=1) for batch in batches]
    )


def _fit_k_means(
    points: np.ndarray, num_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[
        rng.choice(len(points), num_centroids, replace=len(points) < num_centroids)
    ]
    for _ in range(K_MEANS_ITERATIONS):
        assignments = _assign_to_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        cluster_sizes = np.bincount(assignments, minlength=num_centroids)[:, None]
        np.add.at(sums, assignments, points)
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids
