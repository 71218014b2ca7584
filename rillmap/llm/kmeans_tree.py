"""A hierarchical k-means tree over unit vectors, with best-bin-first search (Muja and Lowe, 2009)."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import count

import numpy as np

_LLOYD_ITERATIONS = 10


@dataclass
class _Node:
    """An internal node. Each child is another node or a leaf id; row i of each array describes child i.

    A vector is assigned to the child with the nearest centroid in `directions`. A query's dot product with a row of
    `means` is its mean cosine similarity to that child's vectors, and `margins` estimates how much higher the child's
    best leaf will score.
    """

    directions: np.ndarray
    means: np.ndarray
    margins: np.ndarray
    children: list = field(default_factory=list)


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree. Leaf ids are assigned depth-first from 0, so each subtree has a contiguous range of ids."""

    root: _Node | int
    leaves: int

    @classmethod
    def fit(
        cls, vectors: np.ndarray, branching: int, leaf_size: int, seed: int
    ) -> "KMeansTree":
        """Recursively apply spherical k-means until each cluster has at most `leaf_size` vectors or cannot be split."""
        rng = np.random.default_rng(seed)
        leaf_counter = count()

        def build_subtree(node_vectors: np.ndarray) -> _Node | int:
            num_clusters = min(branching, -(-len(node_vectors) // leaf_size))
            centroids = (
                _fit_centroids(node_vectors, num_clusters, rng)
                if num_clusters > 1
                else []
            )
            if len(centroids) < 2:
                return next(leaf_counter)
            assignments = (node_vectors @ centroids.T).argmax(axis=1)
            node = _Node(centroids, np.zeros_like(centroids), np.zeros(len(centroids)))
            for branch in range(len(centroids)):
                child_vectors = node_vectors[assignments == branch]
                node.means[branch] = child_vectors.mean(axis=0)
                node.children.append(child := build_subtree(child_vectors))
                if isinstance(child, _Node):
                    node.margins[branch] = (
                        2 * np.sqrt(child.means.var(axis=0).mean())
                        + child.margins.mean()
                    )
            return node

        return cls(build_subtree(vectors), next(leaf_counter))

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the id of the leaf that each vector is assigned to."""
        leaf_ids = np.empty(len(vectors), np.int32)
        stack = [(self.root, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if isinstance(node, _Node):
                assignments = (vectors[rows] @ node.directions.T).argmax(axis=1)
                stack += [
                    (node.children[branch], rows[assignments == branch])
                    for branch in np.unique(assignments)
                ]
            else:
                leaf_ids[rows] = node
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-bin-first order, keeping unexplored branches in a priority queue."""
        tiebreaker = count()
        heap = [(0.0, next(tiebreaker), self.root)]
        while heap:
            node = heapq.heappop(heap)[-1]
            if isinstance(node, _Node):
                for score, child in zip(
                    (node.means @ query + node.margins).tolist(), node.children
                ):
                    heapq.heappush(heap, (-score, next(tiebreaker), child))
            else:
                yield node


def _fit_centroids(
    vectors: np.ndarray, clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Run spherical k-means and return the unit-norm centroids of the non-empty clusters."""
    centroids = vectors[rng.choice(len(vectors), clusters, replace=False)]
    for _ in range(_LLOYD_ITERATIONS):
        sums = np.eye(clusters)[(vectors @ centroids.T).argmax(axis=1)].T @ vectors
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids[np.unique((vectors @ centroids.T).argmax(axis=1))]
