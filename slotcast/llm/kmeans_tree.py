"""A hierarchical k-means tree and its best-bin-first traversal (Muja and Lowe, 2009)."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

_LLOYD_ITERATIONS = 12


@dataclass(frozen=True)
class _InternalNode:
    """A non-leaf node with one centroid per child. Each child is another internal node or a leaf ID."""

    centres: np.ndarray
    children: list[_InternalNode | int]


@dataclass(frozen=True)
class KMeansTree:
    """Partitions a vector space into ``n_leaves`` leaves, numbered depth-first so that siblings are adjacent."""

    root: _InternalNode | int
    n_leaves: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, leaf_rows: float, branching: int, seed: int
    ) -> KMeansTree:
        """Recursively cluster the sample until each leaf has at most ``leaf_rows`` rows or only identical rows."""
        rng = np.random.default_rng(seed)
        leaf_ids = count()

        def build_subtree(points: np.ndarray) -> _InternalNode | int:
            if len(points) > leaf_rows:
                centroids, assignments = _fit_kmeans(
                    points, min(branching, math.ceil(len(points) / leaf_rows)), rng
                )
                if len(centroids) > 1:
                    return _InternalNode(
                        centroids,
                        [
                            build_subtree(points[assignments == i])
                            for i in range(len(centroids))
                        ],
                    )
            return next(leaf_ids)

        return cls(build_subtree(sample), next(leaf_ids))

    def to_document(self) -> dict:
        """Convert the tree to a JSON-serialisable dict."""

        def serialize_node(node: _InternalNode | int) -> dict | int:
            if isinstance(node, _InternalNode):
                return {
                    "centres": node.centres.tolist(),
                    "children": list(map(serialize_node, node.children)),
                }
            return node

        return {"root": serialize_node(self.root), "n_leaves": self.n_leaves}

    @classmethod
    def from_document(cls, document: dict) -> KMeansTree:
        """Rebuild a tree from the output of ``to_document``."""

        def deserialize_node(node: dict | int) -> _InternalNode | int:
            if isinstance(node, dict):
                return _InternalNode(
                    np.array(node["centres"]),
                    list(map(deserialize_node, node["children"])),
                )
            return node

        return cls(deserialize_node(document["root"]), document["n_leaves"])

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf ID of each vector, found by descending to the nearest centroid at each level."""
        leaves = np.empty(len(vectors), np.int32)
        stack = [(self.root, np.arange(len(vectors)))]
        while stack:
            node, row_indices = stack.pop()
            if isinstance(node, _InternalNode):
                assignments = _assign_to_centroids(vectors[row_indices], node.centres)
                stack.extend(
                    (node.children[i], row_indices[assignments == i])
                    for i in np.unique(assignments)
                )
            else:
                leaves[row_indices] = node
        return leaves

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield each leaf ID once, starting with the query's leaf and then expanding the nearest unexplored node."""
        tie_breaker = count(1)
        heap = [(-math.inf, 0, self.root)]
        while heap:
            priority, _, node = heapq.heappop(heap)
            if not isinstance(node, _InternalNode):
                yield node
                continue
            distances = np.square(node.centres - query).sum(axis=1)
            if priority == -math.inf:
                distances[distances.argmin()] = priority
            for entry in zip(distances.tolist(), tie_breaker, node.children):
                heapq.heappush(heap, entry)


def _assign_to_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (np.square(centroids).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)


def _fit_kmeans(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``k`` centroids and each point's cluster. Initialises from distinct points; drops empty clusters."""
    distinct_indices = np.unique(
        points @ rng.normal(size=points.shape[1]), return_index=True
    )[1]
    centroids = points[
        rng.choice(distinct_indices, min(k, len(distinct_indices)), replace=False)
    ]
    for _ in range(_LLOYD_ITERATIONS):
        non_empty_clusters, assignments = np.unique(
            _assign_to_centroids(points, centroids), return_inverse=True
        )
        membership = assignments == np.arange(len(non_empty_clusters))[:, None]
        centroids = membership @ points / membership.sum(axis=1, keepdims=True)
    return centroids, assignments
