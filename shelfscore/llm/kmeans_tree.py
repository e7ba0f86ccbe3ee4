"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009)."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_LLOYD_ITERATIONS = 12


class KMeansTree(NamedTuple):
    """A tree storing each node's centroid, children and leaf id (-1 for internal nodes).

    The root is node 0. Leaves are numbered depth first, so nearby leaves have nearby ids.
    """

    centres: np.ndarray
    children: list[np.ndarray]
    leaf_numbers: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_rows: int, seed: int
    ) -> KMeansTree:
        """Split the sample until each leaf has at most ``leaf_rows`` rows or only duplicates."""
        rng = np.random.default_rng(seed)
        centroids = []
        children = []
        stack = [(None, sample)]
        while stack:
            parent, vectors = stack.pop()
            node = len(centroids)
            centroids.append(vectors.mean(axis=0))
            children.append([])
            if parent is not None:
                children[parent].append(node)
            clusters = _run_kmeans(
                vectors, min(branching, -(-len(vectors) // leaf_rows)), rng
            )
            if len(clusters) > 1:
                stack += [(node, cluster) for cluster in clusters]
        is_leaf = np.array([not child_ids for child_ids in children])
        leaf_ids = np.where(is_leaf, np.cumsum(is_leaf) - 1, -1)
        return cls(
            np.array(centroids),
            [np.array(child_ids, int) for child_ids in children],
            leaf_ids,
        )

    @property
    def n_leaves(self) -> int:
        """The number of leaves."""
        return int(self.leaf_numbers.max()) + 1

    def descend(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily following the nearest child."""
        leaf_ids = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            child_ids = self.children[node]
            if not len(child_ids):
                leaf_ids[indices] = self.leaf_numbers[node]
                continue
            nearest = _find_nearest_centroids(vectors[indices], self.centres[child_ids])
            stack += [
                (child_ids[child], indices[nearest == child])
                for child in np.unique(nearest)
            ]
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-bin-first order, resuming at the nearest unexplored branch."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while len(child_ids := self.children[node]):
                sq_dists = np.square(self.centres[child_ids] - query).sum(axis=1)
                (_, node), *unexplored = sorted(
                    zip(sq_dists.tolist(), child_ids.tolist(), strict=True)
                )
                for branch in unexplored:
                    heapq.heappush(queue, branch)
            yield int(self.leaf_numbers[node])


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    shifted = centroids - centroids[0]
    return (
        np.square(shifted).sum(axis=1) - 2 * (vectors - centroids[0]) @ shifted.T
    ).argmin(axis=1)


def _run_kmeans(
    vectors: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Run Lloyd's algorithm with k-means++ initialization and return the non-empty clusters."""
    centroids = []
    min_sq_dists = np.ones(len(vectors))
    while len(centroids) < n_clusters and min_sq_dists.sum() > 0:
        centroids.append(
            vectors[rng.choice(len(vectors), p=min_sq_dists / min_sq_dists.sum())]
        )
        sq_dists = np.square(vectors - centroids[-1]).sum(axis=1)
        min_sq_dists = (
            np.minimum(min_sq_dists, sq_dists) if len(centroids) > 1 else sq_dists
        )
    clusters = [vectors]
    for _ in range(_LLOYD_ITERATIONS if len(centroids) > 1 else 0):
        nearest = _find_nearest_centroids(vectors, np.array(centroids))
        clusters = [vectors[nearest == cluster_id] for cluster_id in np.unique(nearest)]
        centroids = [cluster.mean(axis=0) for cluster in clusters]
    return clusters
