"""A vantage-point tree over 64-bit fingerprints (Yianilos, 1993).

Each node measures the Hamming distance to its vantage point within one 16-bit quarter. The total
distance is the sum over the quarters, so their triangle-inequality bounds add up. If distances were
measured on all bits at once, only the largest bound would apply, and deep trees would prune far less.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

_N_QUARTERS = 4
_VANTAGE_TRIALS = 4
_TRIAL_POINTS = 256
_QUERIES_PER_COMPARISON = 1 << 12


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits between unsigned integers, element-wise."""
    return np.bitwise_count(left ^ right)


class VantageTree(NamedTuple):
    """A vantage-point tree stored as parallel arrays, with the root at index 0.

    Points whose `quarter` is within `radius` of a node's `vantage` go to the child at index `inner`,
    and the rest go to the child at `inner + 1`. Leaves have `inner` set to 0.
    """

    quarter: np.ndarray
    vantage: np.ndarray
    radius: np.ndarray
    inner: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, leaf_size: int) -> Self:
        """Build a tree by splitting the distinct `points` until no leaf has more than `leaf_size`."""
        rng = np.random.default_rng(0)
        queue = [(_split_quarters(np.unique(points)), np.zeros(_N_QUARTERS))]
        nodes = []
        while len(nodes) < len(queue):
            (node_points, split_counts), queue[len(nodes)] = queue[len(nodes)], None
            if node_points.shape[1] <= leaf_size:
                nodes.append((0, 0, 0, 0))
                continue
            quarter, vantage = _choose_vantage(node_points, split_counts, rng)
            distances = hamming_distance(node_points[quarter], vantage)
            radius = np.abs(
                np.cumsum(np.bincount(distances))[:-1] - len(distances) / 2
            ).argmin()
            nodes.append((quarter, vantage, radius, len(queue)))
            split_counts = split_counts + (np.arange(_N_QUARTERS) == quarter)
            queue += [
                (node_points.compress(mask, axis=1), split_counts)
                for mask in (distances <= radius, distances > radius)
            ]
        return cls(*np.array(nodes, np.int32).T.copy())

    def reach(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of the queries that may be within `max_distance` of one of its points.

        By the triangle inequality, a query's distance to a boundary is a lower bound on its distance to
        the points on the other side. A branch is pruned once the tightest bounds of all quarters sum to
        more than `max_distance`. With a `max_distance` of 0, each query reaches only its own leaf.
        """
        quarters = _split_quarters(queries)
        stack = [(0, np.arange(len(queries)), np.zeros(quarters.shape, np.int8))]
        while stack:
            node, query_indices, lower_bounds = stack.pop()
            if not len(query_indices):
                continue
            quarter, vantage, radius, inner = (int(field[node]) for field in self)
            if not inner:
                yield node, query_indices
                continue
            margin = (
                hamming_distance(quarters[quarter].take(query_indices), vantage).view(
                    np.int8
                )
                - radius
            )
            other_quarters_bound = (
                lower_bounds.sum(axis=0, dtype=np.int8) - lower_bounds[quarter]
            )
            for child, bound in ((inner, margin), (inner + 1, 1 - margin)):
                unpruned = np.flatnonzero(other_quarters_bound + bound <= max_distance)
                child_bounds = lower_bounds.take(unpruned, axis=1)
                child_bounds[quarter] = np.maximum(
                    child_bounds[quarter], bound.take(unpruned)
                )
                stack.append((child, query_indices.take(unpruned), child_bounds))


class PointSet:
    """Distinct fingerprints, indexed by a vantage-point tree for range search."""

    def __init__(self, points: np.ndarray, leaf_size: int = 64) -> None:
        self.tree = VantageTree.fit(points, leaf_size)
        self.leaves = {
            leaf: points[point_indices]
            for leaf, point_indices in self.tree.reach(points, 0)
        }

    def near(self, queries: np.ndarray, max_distance: int) -> Iterator[np.ndarray]:
        """Yield all pairs within `max_distance` as bounded-size arrays, with queries in row 0 and points in row 1."""
        for leaf, query_indices in (
            self.tree.reach(queries, max_distance) if self.leaves else ()
        ):
            for start in range(0, len(query_indices), _QUERIES_PER_COMPARISON):
                query_batch = queries[
                    query_indices[start : start + _QUERIES_PER_COMPARISON]
                ]
                points = self.leaves[leaf]
                matches = np.flatnonzero(
                    hamming_distance(points[:, None], query_batch) <= max_distance
                )
                if len(matches):
                    yield np.stack(
                        [
                            query_batch[matches % len(query_batch)],
                            points[matches // len(query_batch)],
                        ]
                    )


def _split_quarters(points: np.ndarray) -> np.ndarray:
    """Split the points into 16-bit quarters, with one row per quarter and one column per point."""
    return (
        np.ascontiguousarray(points).view(np.uint16).reshape(-1, _N_QUARTERS).T.copy()
    )


def _choose_vantage(
    points: np.ndarray, split_counts: np.ndarray, rng: np.random.Generator
) -> tuple[int, int]:
    """Choose a quarter and a vantage point in it, favouring the quarters that ancestor nodes split on least.

    A higher variance in distance leaves fewer points near the boundary.
    """
    sample = points[:, :: points.shape[1] // _TRIAL_POINTS + 1]
    candidates = sample[:, rng.integers(sample.shape[1], size=_VANTAGE_TRIALS)]
    scores = (
        hamming_distance(candidates[:, :, None], sample[:, None, :]).var(axis=2)
        / (1 + split_counts[:, None]) ** 2
    )
    quarter, best_index = divmod(int(scores.argmax()), _VANTAGE_TRIALS)
    return quarter, int(candidates[quarter, best_index])
