"""The in-memory part of the vector index: balanced centroids and a nearest-neighbour graph for searching them.

All vectors are L2-normalised. Distances are squared Euclidean, which equals ``2 - 2 * cosine``.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from daybook.llm.arrays import indices_within_runs, unique_counts

# Maximum number of cells of a similarity matrix or visited mask held in memory at once.
MAX_CELLS = 1 << 22
_DEGREE = 16
_SPLIT_STEPS, _REFINEMENTS = 5, 3


class Found(NamedTuple):
    """Search results as (vector row, centroid) pairs, sorted by row and then by distance."""

    rows: np.ndarray
    nodes: np.ndarray
    distances: np.ndarray

    def take(self, indexer: np.ndarray) -> "Found":
        """Select pairs by index array or boolean mask."""
        return Found(*(column[indexer] for column in self))

    @staticmethod
    def joined(results: list["Found"]) -> "Found":
        """Concatenate search results in the given order."""
        return Found(*map(np.concatenate, zip(*results, strict=True)))


def fit_balanced_centroids(sample: np.ndarray, n_lists: int) -> np.ndarray:
    """Split a sample into equal-sized clusters with bisecting k-means, then refine and deduplicate the centroids."""
    rng = np.random.default_rng(0)
    cluster_sums = []
    stack = [(sample, n_lists)]
    while stack:
        points, n_clusters = stack.pop()
        if n_clusters == 1:
            cluster_sums.append(points.sum(axis=0))
            continue
        split_index = len(points) * (n_clusters // 2) // n_clusters
        direction = rng.standard_normal(points.shape[1], np.float32)
        for _ in range(_SPLIT_STEPS):
            points = points[np.argsort(points @ direction, kind="stable")]
            direction = points[split_index:].mean(axis=0) - points[:split_index].mean(
                axis=0
            )
        stack += [
            (points[split_index:], n_clusters - n_clusters // 2),
            (points[:split_index], n_clusters // 2),
        ]

    centroids = _l2_normalize(np.array(cluster_sums))
    for _ in range(_REFINEMENTS):
        sums = centroids.copy()
        for points in _split_into_batches(sample, len(centroids)):
            np.add.at(sums, (points @ centroids.T).argmax(axis=1), points)
        centroids = _l2_normalize(sums)
    return centroids[
        np.sort(np.unique(centroids.round(4), axis=0, return_index=True)[1])
    ]


@dataclass(frozen=True)
class CentroidGraph:
    """A k-nearest-neighbour graph of centroids. Each also links to the next by index, to keep the graph connected."""

    centroids: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray) -> "CentroidGraph":
        """Build the graph from a non-empty array of centroids."""
        degree = min(_DEGREE + 1, len(centroids))
        batches = _split_into_batches(centroids, len(centroids))
        nearest = np.vstack(
            [
                np.argpartition(-batch @ centroids.T, degree - 1)[:, :degree].copy()
                for batch in batches
            ]
        )
        return cls(
            centroids,
            np.column_stack([nearest, np.roll(np.arange(len(centroids)), -1)]),
        )

    def search(
        self, vectors: np.ndarray, beam_width: int, max_distance_ratio: float = 0.0
    ) -> Found:
        """Find the approximate ``beam_width`` nearest centroids for each vector.

        Also returns every centroid found within ``max_distance_ratio`` times the nearest distance. The beam search
        starts from a few evenly spaced entry points and expands every centroid that it keeps.
        """
        results, row_offset = [], 0
        for batch in _split_into_batches(
            vectors.astype(np.float32), max(len(self.centroids), 4_096)
        ):
            matches = self._walk(batch, beam_width, max_distance_ratio)
            results.append(matches._replace(rows=matches.rows + row_offset))
            row_offset += len(batch)
        return Found.joined(results)

    def assign(
        self, vectors: np.ndarray, max_replicas: int, max_distance_ratio: float
    ) -> Found:
        """Assign each vector to its nearest posting list, and replicate boundary vectors to other nearby lists.

        Replicas go to lists within ``max_distance_ratio`` times the nearest distance. A list is skipped if its
        centroid is closer to the previous candidate's centroid than to the vector, because a query that probes
        one of the two lists is likely to probe the other.
        """
        candidates = self.search(vectors, max_replicas)
        ranks = indices_within_runs(candidates.rows)
        is_close = (
            candidates.distances
            <= max_distance_ratio * candidates.distances[np.arange(len(ranks)) - ranks]
        )
        candidates = candidates.take(is_close)
        ranks = ranks[is_close]
        distances_to_previous = _paired_distances(
            self.centroids,
            candidates.nodes,
            self.centroids,
            np.roll(candidates.nodes, 1),
        )
        return candidates.take(
            (ranks == 0) | (distances_to_previous >= candidates.distances)
        )

    def _walk(
        self, vectors: np.ndarray, beam_width: int, max_distance_ratio: float
    ) -> Found:
        n_centroids = len(self.centroids)
        pair_ids = (
            np.arange(len(vectors))[:, None] * n_centroids
            + np.arange(0, n_centroids, math.isqrt(n_centroids))
        ).ravel()
        is_visited = np.zeros(len(vectors) * n_centroids, bool)
        beam = Found(pair_ids[:0], pair_ids[:0], np.zeros(0, np.float32))
        while len(pair_ids):
            is_visited[pair_ids] = True
            rows, nodes = np.divmod(pair_ids, n_centroids)
            candidates = Found.joined(
                [
                    Found(
                        rows,
                        nodes,
                        _paired_distances(vectors, rows, self.centroids, nodes),
                    ),
                    beam,
                ]
            )
            # Positive floats sort in the same order as their integer bit patterns.
            order = np.argsort(
                candidates.rows << 32 | candidates.distances.view(np.int32),
                kind="stable",
            )
            candidates = candidates.take(order)
            ranks = indices_within_runs(candidates.rows)
            in_beam = (ranks < beam_width) | (
                candidates.distances
                <= max_distance_ratio
                * candidates.distances[np.arange(len(ranks)) - ranks]
            )
            beam = candidates.take(in_beam)
            frontier = candidates.take(in_beam & (order < len(pair_ids)))
            pair_ids = (
                frontier.rows[:, None] * n_centroids + self.edges[frontier.nodes]
            ).ravel()
            pair_ids = unique_counts(pair_ids[~is_visited[pair_ids]])[0]
        return beam


def _paired_distances(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the distance for each pair of rows, clamped to a small epsilon so that ratio thresholds still work."""
    batches = zip(
        _split_into_batches(left_rows, 64 * left.shape[1]),
        _split_into_batches(right_rows, 64 * left.shape[1]),
        strict=True,
    )
    cosines = [
        np.einsum(
            "ij,ij->i", left.take(left_batch, axis=0), right.take(right_batch, axis=0)
        )
        for left_batch, right_batch in batches
    ]
    return np.maximum(2 - 2 * np.concatenate(cosines), np.float32(1e-6))


def _split_into_batches(rows: np.ndarray, cells_per_row: int) -> list[np.ndarray]:
    batch_size = max(MAX_CELLS // cells_per_row, 1)
    return [
        rows[start : start + batch_size]
        for start in range(0, max(len(rows), 1), batch_size)
    ]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.float32(1e-12)
    )
