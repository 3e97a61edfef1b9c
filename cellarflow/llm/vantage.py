"""Exact search for 64-bit fingerprints within a small Hamming distance, using vantage-point trees.

Each node splits its points at a radius around a vantage point. By the triangle inequality, two points
within ``max_distance`` of each other differ by at most ``max_distance`` in their distance from it. Both
points of a pair are therefore beyond the radius, or both are within the radius plus ``max_distance``,
so the two branches overlap by that margin and can be searched independently.

The top of the tree partitions the fingerprints into overlapping shards. Each task builds the rest of
the tree for its shard, and returns a spanning forest of its matches rather than every pair.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarflow.session import choose_task_count

_SMALLEST_SHARD, _LARGEST_SHARD = 2**12, 2**20
# The sample only determines the shard boundaries; it does not affect which fingerprints are connected.
_SAMPLED_PER_SHARD, _LARGEST_SAMPLE = 64, 2**19
_LEAF_SIZE = 256
_N_VANTAGE_CANDIDATES = 8
_N_DISTANCES = 65
_COMPARISONS_PER_BATCH = 2**20


class _Node(NamedTuple):
    """A tree node whose children are at indices ``inner`` and ``inner + 1``. For a leaf, ``inner`` is 0."""

    vantage: int = 0
    radius: int = 0
    inner: int = 0


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int | None = None
) -> DataFrame:
    """Return edges (``node``, ``other``) that span exactly the connected components of distinct fingerprints.

    Two fingerprints are adjacent if they are within ``max_distance``. By default, shards are sized to
    keep the cluster busy while fitting comfortably in a task's memory.
    """
    spark = fingerprints.sparkSession
    n_points = fingerprints.count()
    shard_size = shard_size or min(
        max(n_points // choose_task_count(spark), _SMALLEST_SHARD), _LARGEST_SHARD
    )
    sample_mod = math.ceil(
        max(shard_size / _SAMPLED_PER_SHARD, n_points / _LARGEST_SAMPLE)
    )
    sample = fingerprints.filter(
        F.pmod(F.xxhash64("fingerprint"), F.lit(sample_mod)) == 0
    ).limit(2 * _LARGEST_SAMPLE)
    nodes = _build_routing_tree(
        np.sort(_fingerprints_as_uint64(sample.toArrow())), max_distance
    )
    tree = np.array(
        nodes, [("vantage", np.uint64), ("radius", np.int32), ("inner", np.int32)]
    )

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shards, points in _route_to_leaves(
                tree, _fingerprints_as_uint64(batch), max_distance
            ):
                yield pa.record_batch(
                    {"shard": shards, "fingerprint": points.view(np.int64)}
                )

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        points = np.sort(shard["fingerprint"].to_numpy())
        roots = points[_find_component_roots(points.view(np.uint64), max_distance)]
        return pa.table({"node": points, "other": roots}).filter(points != roots)

    return (
        fingerprints.select("fingerprint")
        .mapInArrow(assign_shards, "shard int, fingerprint long")
        .repartition(choose_task_count(spark, len(nodes)), "shard")
        .groupBy("shard")
        .applyInArrow(find_shard_edges, "node long, other long")
    )


def _fingerprints_as_uint64(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return table["fingerprint"].to_numpy().view(np.uint64)


def _find_best_split(
    points: np.ndarray, max_distance: int, rng: np.random.Generator
) -> tuple[np.uint64, int] | None:
    """Return the candidate vantage point and radius that minimize pairwise comparisons, or None if none reduces them.

    Candidates include random 64-bit values as well as data points, which are nearly equidistant in a tight cluster.
    """
    sample = points[:: max(len(points) // _LEAF_SIZE, 1)]
    vantages = rng.integers(2**64, size=_N_VANTAGE_CANDIDATES, dtype=np.uint64)
    vantages[::2] = sample[vantages[::2] % len(sample)]
    bins = (
        np.bitwise_count(vantages[:, None] ^ sample)
        + _N_DISTANCES * np.arange(_N_VANTAGE_CANDIDATES)[:, None]
    )
    counts = np.bincount(bins.ravel(), minlength=_N_DISTANCES * _N_VANTAGE_CANDIDATES)
    cum_counts = counts.reshape(-1, _N_DISTANCES).cumsum(axis=1)
    pair_counts = (
        cum_counts[:, max_distance:] ** 2
        + (len(sample) - cum_counts[:, : _N_DISTANCES - max_distance]) ** 2
    )
    best, radius = divmod(int(pair_counts.argmin()), pair_counts.shape[1])
    return (
        (vantages[best], radius)
        if pair_counts[best, radius] < len(sample) ** 2
        else None
    )


def _partition_points(
    points: np.ndarray, vantage: np.ndarray, radius: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the inner and outer branches. Points in the overlap margin belong to both."""
    distances = np.bitwise_count(points ^ vantage)
    return distances <= radius + max_distance, distances > radius


def _build_routing_tree(sample: np.ndarray, max_distance: int) -> list[_Node]:
    rng = np.random.default_rng(0)
    nodes = [_Node()]
    stack = [(0, sample)]
    while stack:
        node_id, points = stack.pop()
        if len(points) > _SAMPLED_PER_SHARD and (
            split := _find_best_split(points, max_distance, rng)
        ):
            nodes[node_id] = _Node(*split, inner=len(nodes))
            for mask in _partition_points(points, *split, max_distance):
                stack.append((len(nodes), points[mask]))
                nodes.append(_Node())
    return nodes


def _route_to_leaves(
    tree: np.ndarray, points: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield leaf ids and the points routed to them, one tree level at a time."""
    node_ids = np.zeros(len(points), np.int32)
    while len(points):
        nodes = tree[node_ids]
        is_leaf = nodes["inner"] == 0
        yield node_ids[is_leaf], points[is_leaf]
        inner_mask, outer_mask = (
            mask & ~is_leaf
            for mask in _partition_points(
                points, nodes["vantage"], nodes["radius"], max_distance
            )
        )
        points = np.append(points[inner_mask], points[outer_mask])
        node_ids = np.append(nodes["inner"][inner_mask], nodes["inner"][outer_mask] + 1)


def _find_component_roots(points: np.ndarray, max_distance: int) -> np.ndarray:
    """For each point in a shard, return the smallest index in its connected component."""
    rng = np.random.default_rng(1)
    parents = np.arange(len(points))
    stack = [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        node_points = points[indices]
        if len(indices) > _LEAF_SIZE and (
            split := _find_best_split(node_points, max_distance, rng)
        ):
            stack += [
                indices[mask]
                for mask in _partition_points(node_points, *split, max_distance)
            ]
            continue
        step = max(_COMPARISONS_PER_BATCH // len(indices), 1)
        for start in range(0, len(indices), step):
            is_match = (
                np.bitwise_count(
                    node_points[start : start + step, None] ^ node_points[start:]
                )
                <= max_distance
            )
            left, right = np.divmod(np.flatnonzero(is_match), is_match.shape[1])
            _union(
                parents,
                indices[start + left[left < right]],
                indices[start + right[left < right]],
            )
    return _find(parents, np.arange(len(points)))


def _find(parents: np.ndarray, indices: np.ndarray) -> np.ndarray:
    while ((parent_indices := parents[indices]) != indices).any():
        parents[indices] = parents[parent_indices]
        indices = parents[parent_indices]
    return indices


def _union(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find(parents, left)
        right = _find(parents, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
