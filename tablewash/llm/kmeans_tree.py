"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2014)."""

import heapq
import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple, Self

import numpy as np

_LLOYD_STEPS = 12


class KMeansTree(NamedTuple):
    """Array-backed tree rooted at node 0. Each node has a centre and a [start, end) range of child indices."""

    centres: np.ndarray
    children: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, branching: int, leaf_size: int) -> Self:
        """Recursively cluster the distinct vectors in `sample` until each cluster has at most `leaf_size`."""
        rng = np.random.default_rng(0)
        unique_vectors = np.unique(sample, axis=0)
        node_vectors = [unique_vectors]
        centres = [unique_vectors.mean(axis=0)]
        children = []
        while len(children) < len(node_vectors):
            vectors, node_vectors[len(children)], start = (
                node_vectors[len(children)],
                None,
                len(node_vectors),
            )
            if len(vectors) > leaf_size:
                child_centres = _fit_kmeans(
                    vectors, min(branching, math.ceil(len(vectors) / leaf_size)), rng
                )
                assignments = _assign_to_centres(vectors, child_centres)
                if len(nonempty_clusters := np.unique(assignments)) > 1:
                    centres += list(child_centres[nonempty_clusters])
                    node_vectors += [
                        vectors[assignments == child] for child in nonempty_clusters
                    ]
            children.append((start, len(node_vectors)))
        return cls(np.array(centres), np.array(children))

    def grafted(self, subtrees: Mapping[int, Self]) -> Self:
        """Return a copy of this tree with leaves replaced by `subtrees`, which is keyed by leaf index."""
        centres = [self.centres]
        children = [self.children.copy()]
        n_nodes = len(self.centres)
        for leaf, subtree in sorted(subtrees.items()):
            reindexed = subtree.children + n_nodes - 1
            children[0][leaf] = reindexed[0]
            centres.append(subtree.centres[1:])
            children.append(reindexed[1:])
            n_nodes += len(reindexed) - 1
        return type(self)(np.concatenate(centres), np.concatenate(children))

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            start, end = self.children[node]
            leaves[indices] = node
            if start < end and len(indices):
                assignments = start + _assign_to_centres(
                    vectors[indices], self.centres[start:end]
                )
                stack += [
                    (child, indices[assignments == child])
                    for child in range(start, end)
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order for `query`.

        Each descent follows the nearest child and pushes its siblings onto a priority queue ordered by
        distance. The next descent starts from the nearest branch in the queue.
        """
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while (start := self.children[node, 0]) < (end := self.children[node, 1]):
                distances = np.square(self.centres[start:end] - query).sum(axis=1)
                (_, node), *siblings = sorted(
                    zip(distances.tolist(), range(start, end))
                )
                for branch in siblings:
                    heapq.heappush(queue, branch)
            yield node


def _assign_to_centres(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (np.square(centres).sum(axis=1) - 2 * (vectors @ centres.T)).argmin(axis=1)


def _fit_kmeans(vectors: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    centres = vectors[rng.choice(len(vectors), k, replace=False)]
    for _ in range(_LLOYD_STEPS):
        cluster_masks = (
            _assign_to_centres(vectors, centres) == np.arange(len(centres))[:, None]
        )
        cluster_masks = cluster_masks[cluster_masks.any(axis=1)]
        centres = (
            cluster_masks.astype(float)
            @ vectors
            / cluster_masks.sum(axis=1, keepdims=True)
        )
    return centres
