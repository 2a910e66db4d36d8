"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009)."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_ROOT = 0
_LLOYD_STEPS = 10


@dataclass(frozen=True)
class KMeansTree:
    """Tree nodes and their centroids. The leaves of each subtree are numbered consecutively."""

    centres: np.ndarray
    children: list[range]
    leaf_numbers: dict[int, int]

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_size: int, seed: int = 0
    ) -> KMeansTree:
        """Split the sample until each leaf has at most `leaf_size` distinct vectors."""
        rng = np.random.default_rng(seed)
        centres = [np.zeros(sample.shape[1])]
        children = [range(0)]
        leaf_numbers = {}
        stack = [(_ROOT, np.unique(sample, axis=0))]
        while stack:
            node, points = stack.pop()
            clusters = _k_means(
                points, min(branching, -(-len(points) // leaf_size)), rng
            )
            if len(clusters) < 2:
                leaf_numbers[node] = len(leaf_numbers)
                continue
            children[node] = range(len(centres), len(centres) + len(clusters))
            centres += [cluster.mean(axis=0) for cluster in clusters]
            children += [range(0)] * len(clusters)
            stack += zip(children[node], clusters)
        return cls(np.array(centres), children, leaf_numbers)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.empty(len(vectors), np.int32)
        stack = [(_ROOT, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            if not (children := self.children[node]):
                leaves[indices] = self.leaf_numbers[node]
            elif len(indices):
                nearest = _nearest_centres(vectors[indices], self.centres[children])
                stack += (
                    (child, indices[nearest == i]) for i, child in enumerate(children)
                )
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order.

        A descent takes the nearest child and queues its siblings by their distance from the query.
        After each leaf, the next descent starts from the nearest node in the priority queue.
        """
        queue = [(0.0, _ROOT)]
        while queue:
            _, node = heapq.heappop(queue)
            while children := self.children[node]:
                diffs = self.centres[children.start : children.stop] - query
                (_, node), *siblings = sorted(
                    zip((diffs * diffs).sum(axis=1).tolist(), children)
                )
                for sibling in siblings:
                    heapq.heappush(queue, sibling)
            yield self.leaf_numbers[node]


def _nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres * centres).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Partition distinct points into at most `k` clusters using Lloyd's algorithm."""
    if k < 2:
        return [points]
    centres = rng.choice(points, k, replace=False)
    for _ in range(_LLOYD_STEPS):
        labels = _nearest_centres(points, centres)
        clusters = [points[labels == label] for label in np.unique(labels)]
        centres = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters
