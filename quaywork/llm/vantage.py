"""Vantage-point trees over 64-bit fingerprints (Yianilos, 1993), using Hamming distance.

Each node partitions fingerprints by distance to its vantage point. By the triangle inequality, two
fingerprints within ``radius`` of each other differ by at most ``radius`` in that distance.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

_LEAF_SIZE = 128
_QUERIES_PER_COMPARISON = 8192
_VANTAGE_TRIALS = 8
_PAIRS_PER_MERGE = 1 << 20

# Overlapping children above this fraction would together cost more to search than their parent.
_MAX_SPLIT_FRACTION = 0.75

# Above this radius, splits of uniformly distributed fingerprints always exceed that fraction.
MAX_RADIUS = 5


def hamming_distances(points: np.ndarray, vantage) -> np.ndarray:
    return np.bitwise_count(points ^ vantage).view(np.int8)


@dataclass
class ShardTree:
    """The top levels of a vantage-point tree, whose leaves are overlapping shards.

    A node routes distances up to ``threshold + radius`` to its inner child and those above
    ``threshold`` to its outer child, so every pair within ``radius`` shares at least one shard.
    """

    radius: int
    # Internal node id -> (vantage point, threshold, inner child id). The outer child is inner + 1.
    nodes: dict[int, tuple[np.uint64, int, int]] = field(default_factory=dict)

    @classmethod
    def fit(cls, sample: np.ndarray, radius: int, leaf_points: float) -> "ShardTree":
        """Fit a tree targeting ``leaf_points`` sample points per shard.

        The sample only affects shard balance, not correctness.
        """
        if not 0 <= radius <= MAX_RADIUS:
            raise ValueError(f"the distance must be between 0 and {MAX_RADIUS} bits")
        tree = cls(radius)
        stack = [(0, sample)]
        rng = np.random.default_rng(0)
        while stack:
            node, points = stack.pop()
            if len(points) <= max(leaf_points, 1):
                continue
            # Points in a tight cluster are roughly equidistant, so also try points outside it.
            random_points = rng.integers(0, 2**64, _VANTAGE_TRIALS, np.uint64)
            candidates = [*rng.choice(points, _VANTAGE_TRIALS), *random_points]
            larger_size, vantage, threshold = min(
                tree._try_split(points, c) for c in candidates
            )
            if larger_size <= _MAX_SPLIT_FRACTION * len(points):
                tree.nodes[node] = vantage, threshold, 2 * len(tree.nodes) + 1
                stack += tree._children(node, points)
        return tree

    @property
    def shard_count(self) -> int:
        return len(self.nodes) + 1

    def route(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Route points to shards, yielding the id and points of each non-empty shard."""
        stack = [(0, points)]
        while stack:
            node, node_points = stack.pop()
            if len(node_points) and node in self.nodes:
                stack += self._children(node, node_points)
            elif len(node_points):
                yield node, node_points

    def _try_split(
        self, points: np.ndarray, vantage: np.uint64
    ) -> tuple[int, np.uint64, int]:
        """Return the larger child size, vantage point and threshold of the most balanced split."""
        cum_counts = np.cumsum(
            np.bincount(hamming_distances(points, vantage), minlength=65 + self.radius)
        )
        larger_sizes = np.maximum(
            cum_counts[self.radius :], len(points) - cum_counts[:65]
        )
        return int(larger_sizes.min()), vantage, int(larger_sizes.argmin())

    def _children(self, node: int, points: np.ndarray) -> list[tuple[int, np.ndarray]]:
        vantage, threshold, inner = self.nodes[node]
        dist = hamming_distances(points, vantage)
        return [
            (inner, points[dist <= threshold + self.radius]),
            (inner + 1, points[dist > threshold]),
        ]


def find_pairs_within_radius(points: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    """Yield all index pairs within ``radius`` as (2, n) arrays. ``points`` must be distinct.

    Every point is a query. Queries traverse the tree together, and each skips the branches that
    the triangle inequality rules out.
    """
    rng = np.random.default_rng(0)
    stack = [(np.arange(len(points)), np.arange(len(points)))]
    while stack:
        indices, queries = stack.pop()
        if len(indices) <= _LEAF_SIZE:
            for start in range(0, len(queries), _QUERIES_PER_COMPARISON):
                batch = queries[start : start + _QUERIES_PER_COMPARISON]
                matches = np.flatnonzero(
                    hamming_distances(points[indices, None], points[batch]) <= radius
                )
                pairs = np.stack(
                    [indices[matches // len(batch)], batch[matches % len(batch)]]
                )
                yield pairs[:, pairs[0] < pairs[1]]
            continue
        vantage = points[indices[rng.integers(len(indices))]]
        dist = hamming_distances(points[indices], vantage)
        query_dist = hamming_distances(points[queries], vantage)
        threshold = min(int(np.median(dist)), int(dist.max()) - 1)
        stack.append(
            (indices[dist <= threshold], queries[query_dist <= threshold + radius])
        )
        stack.append(
            (indices[dist > threshold], queries[query_dist > threshold - radius])
        )


def find_component_roots(points: np.ndarray, radius: int) -> np.ndarray:
    """Link points within ``radius`` and return the lowest index in each point's component."""
    roots = np.arange(len(points))
    buffer = []
    n_pairs = 0
    for pairs in find_pairs_within_radius(points, radius):
        buffer.append(pairs)
        n_pairs += pairs.shape[1]
        if n_pairs >= _PAIRS_PER_MERGE:
            roots = _union_components(roots, *np.hstack(buffer))
            buffer = []
            n_pairs = 0
    return _union_components(roots, *np.hstack(buffer)) if buffer else roots


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge each pair's components under the smaller root (union-find with path compression)."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((parents := roots[roots]) != roots).any():
            roots = parents
    return roots
