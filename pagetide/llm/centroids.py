"""The part of the nearest-neighbour index that every task holds in memory: centroids and their proximity graph."""

from dataclasses import dataclass

import numpy as np

from pagetide.llm.batches import lengths_to_offsets, concat_ranges

# Limits on temporary array sizes: distances stored per block, and vector pairs subtracted per block.
DISTANCES_PER_BLOCK = 2**20
PAIRS_PER_BLOCK = 2**13
# Nearest-neighbour edges per centroid, and the minimum beam width of a search.
DEGREE, BEAM = 16, 32


def block_slices(num_rows: int, num_columns: int) -> list[slice]:
    block_size = max(1, DISTANCES_PER_BLOCK // max(num_columns, 1))
    return [
        slice(start, start + block_size) for start in range(0, num_rows, block_size)
    ]


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute all pairwise squared distances with one matrix product. Fast, but loses precision for close vectors."""
    squared_norm_sums = np.add.outer(
        np.einsum("ij,ij->i", left, left), np.einsum("ij,ij->i", right, right)
    )
    return np.maximum(squared_norm_sums - 2 * left @ right.T, 0)


def paired_distances(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute row-wise Euclidean distances between ``left[left_idx]`` and ``right[right_idx]`` by subtraction."""
    distances = np.empty(len(left_idx))
    for start in range(0, len(left_idx), PAIRS_PER_BLOCK):
        block = slice(start, start + PAIRS_PER_BLOCK)
        distances[block] = np.sqrt(
            np.square(left[left_idx[block]] - right[right_idx[block]]).sum(axis=1)
        )
    return distances


def _balanced_centroids(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Compute ``k`` centroids by bisecting k-means, splitting points in proportion to each side's centroid count."""
    if k == 1:
        return [points.mean(axis=0)]
    split_index = len(points) * (k // 2) // k
    direction = rng.normal(size=points.shape[1])
    for _ in range(6):
        left, right = np.split(
            points[np.argpartition(points @ direction, split_index)], [split_index]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _balanced_centroids(left, k // 2, rng) + _balanced_centroids(
        right, k - k // 2, rng
    )


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each point's ``k`` nearest centroids, sorted by distance."""
    k = min(k, len(centroids))
    nearest = np.empty((len(points), k), int)
    for block in block_slices(len(points), len(centroids)):
        sq_distances = squared_distances(points[block], centroids)
        top_k = np.argpartition(sq_distances, k - 1, axis=1)[:, :k]
        nearest[block] = np.take_along_axis(
            top_k, np.take_along_axis(sq_distances, top_k, 1).argsort(axis=1), 1
        )
    return nearest


@dataclass(frozen=True)
class CentroidGraph:
    """A proximity graph in CSR format: the neighbours of centroid ``c`` are ``neighbours[starts[c]:starts[c + 1]]``."""

    centres: np.ndarray
    starts: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_lists: int, seed: int) -> "CentroidGraph":
        """Fit balanced clusters and build a graph of their distinct centroids. Nearby ones tend to get nearby ids."""
        centroids = np.array(
            _balanced_centroids(
                sample, min(num_lists, len(sample)), np.random.default_rng(seed)
            )
        )
        centroids = centroids[
            np.sort(np.unique(centroids, axis=0, return_index=True)[1])
        ]
        centroid_ids = np.arange(len(centroids))
        # An edge to the next centroid id keeps the graph connected.
        targets = np.column_stack(
            [
                _nearest_centroids(centroids, centroids, DEGREE + 1),
                np.roll(centroid_ids, -1),
            ]
        )
        edges = np.column_stack(
            [np.repeat(centroid_ids, targets.shape[1]), targets.ravel()]
        )
        edges = np.unique(np.vstack([edges, edges[:, ::-1]]), axis=0)
        return cls(centroids, lengths_to_offsets(np.bincount(edges[:, 0])), edges[:, 1])

    def assign(
        self, vectors: np.ndarray, replicas: int, closure: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign each vector to at most ``replicas`` posting lists and return (row indices, list ids).

        A vector goes to its nearest list and to others within ``closure`` times that distance. A candidate is skipped
        if an already selected centroid lies between it and the vector, since a search that reaches one is likely to
        reach the other.
        """
        candidates = _nearest_centroids(vectors, self.centres, replicas)
        rows = np.arange(len(vectors))
        distances = np.column_stack(
            [paired_distances(vectors, rows, self.centres, ids) for ids in candidates.T]
        )
        selected = distances <= closure * distances[:, :1]
        for j in range(1, candidates.shape[1]):
            for i in range(j):
                active = np.flatnonzero(selected[:, j] & selected[:, i])
                separation = paired_distances(
                    self.centres,
                    candidates[active, i],
                    self.centres,
                    candidates[active, j],
                )
                selected[active, j] = (
                    np.hypot(separation, distances[active, i]) > distances[active, j]
                )
        return np.nonzero(selected)[0], candidates[selected]

    def search(
        self, queries: np.ndarray, ratio: float, sizes: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the posting lists to probe for each query and return (query indices, list ids).

        A list is selected if its centroid is within ``ratio`` times the distance to the query's nearest centroid.
        Beam search runs for all queries at once, from a few evenly spaced entry points. A centroid is expanded if it is
        among the ``BEAM`` nearest found so far or lies within the ratio. The next nearest lists are then added until
        the ``sizes`` of a query's lists sum to at least ``k``.
        """
        n = len(self.centres)
        distances = np.full((len(queries), n), np.inf)
        expanded = np.zeros((len(queries), n), bool)
        visited = np.zeros_like(expanded)
        visited[:, :: max(1, n // BEAM)] = True
        while True:
            rows, list_ids = np.nonzero(visited & np.isinf(distances))
            distances[rows, list_ids] = paired_distances(
                queries, rows, self.centres, list_ids
            )
            selected = distances <= ratio * distances.min(axis=1, keepdims=True)
            beam_radius = np.partition(distances, min(BEAM, n) - 1, axis=1)[
                :, [min(BEAM, n) - 1]
            ]
            rows, list_ids = np.nonzero(
                (selected | (distances <= beam_radius)) & ~expanded
            )
            if not len(rows):
                break
            expanded[rows, list_ids] = True
            degrees = self.starts[list_ids + 1] - self.starts[list_ids]
            visited[
                np.repeat(rows, degrees),
                self.neighbours[concat_ranges(self.starts[list_ids], degrees)],
            ] = True
        for row in np.flatnonzero(selected @ sizes < k):
            order = np.argsort(distances[row])
            selected[row, order[lengths_to_offsets(sizes[order])[:-1] < k]] = True
        return np.nonzero(selected)
