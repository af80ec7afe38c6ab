"""Estimate the number of audience clusters with hierarchical density-based clustering.

The HDBSCAN hierarchy (Campello, Moulavi and Sander, 2013) describes which readers are connected at
each radius. As the radius shrinks, a cluster loses noise points until it splits or falls below the
minimum size. Its *stability* is the sum, over its readers, of the log-radius range in which each
belongs to it. The result is the set of disjoint clusters with the highest total stability, which
may be the whole audience. No tuning is needed; the only constraint is the minimum cluster share.

The hierarchy is built on micro-cluster means rather than individual readers (as in Breunig et al.,
2001), using enough micro-clusters (*cells*) to resolve the smallest allowed cluster. Every reader
still contributes: Spark computes the density around each mean and the distances between cells over
the full matrix, at a cost that is linear in its size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame

from readerbase.modeling.geometry import squared_distances
from readerbase.modeling.matrix import Arrays, Block, DistributedMatrix, feature_matrix
from readerbase.modeling.scaling import fit_scaler
from readerbase.modeling.summary import MicroClusterSummary, summarize
from readerbase.operators.frames import from_records
from readerbase.settings import DEFAULTS, ClusteringSettings

# Anchors are compared pairwise, so settings that require more than this are rejected.
MAX_ANCHORS = 3_000
# Radii for counting the readers around each anchor, in z-score units and spaced 4% apart.
RADII = np.geomspace(1e-3, 1e3, 350)


@dataclass(frozen=True)
class _ClusterNode:
    """A connected set of cells. ``levels`` sums the log radius at which each reader joined its
    current cluster; ``parts`` and ``stability`` are the best subclusters' sizes and stability.
    """

    users: float
    levels: float
    parts: tuple[float, ...] = ()
    stability: float = 0.0

    def ended(self, log_radius: float) -> _ClusterNode:
        """Close the cluster at ``log_radius``, selecting it unless its subclusters are more stable."""
        own_stability = self.users * log_radius - self.levels
        if self.parts and self.stability > own_stability:
            return self
        return replace(self, parts=(self.users,), stability=own_stability)


def discover_k(
    readers: DataFrame, settings: ClusteringSettings = DEFAULTS.clustering
) -> DataFrame:
    """Return one row with ``natural_k``, the size of each dense cluster and the noise count.

    Each restart samples its own anchors, and the one with the median cluster count is reported.
    """
    min_share = Fraction(str(settings.min_cluster_share))
    if min_share * MAX_ANCHORS < settings.anchors_per_group:
        raise ValueError(
            f"resolving groups this small would take over {MAX_ANCHORS} anchors"
        )
    with feature_matrix(readers, fit_scaler(readers)) as matrix:
        num_anchors = math.ceil(settings.anchors_per_group / min_share)
        summaries = summarize(matrix, settings.seeds, num_anchors)
        total_users = int(summaries[0].totals.users.sum()) if summaries else 0
        min_cluster_size = math.ceil(min_share * total_users)
        sizes = []
        if total_users:
            restart_sizes = [
                _stable_cluster_sizes(matrix, summary, min_cluster_size)
                for summary in summaries
            ]
            sizes = sorted(restart_sizes, key=len)[len(restart_sizes) // 2]
    record = {
        "natural_k": len(sizes),
        "users": total_users,
        "noise_users": total_users - sum(sizes),
        "min_cluster_users": min_cluster_size,
        "cluster_users": sizes,
    }
    schema = (
        "natural_k int, users bigint, noise_users bigint, min_cluster_users bigint,"
        " cluster_users array<bigint>"
    )
    return from_records(readers.sparkSession, [record], schema)


def _stable_cluster_sizes(
    matrix: DistributedMatrix, summary: MicroClusterSummary, min_cluster_size: int
) -> list[int]:
    """Merge cells by single linkage and return the sizes of the most stable clusters."""
    cell_sizes = summary.totals.users
    centres = summary.totals.means
    core_dists = _core_distances(matrix, centres, min_cluster_size)
    reachability = np.maximum(
        _cell_distances(matrix, centres), np.maximum.outer(core_dists, core_dists)
    )
    nodes = [
        _ClusterNode(n, n * math.log(core_dist))
        for n, core_dist in zip(cell_sizes, core_dists)
    ]
    cell_to_node = np.arange(len(nodes))
    # The root has no parent to merge into. Close it at the radius where only noise remains outside
    # it, capped at the root-mean-square distance between two readers.
    root_radius = max(
        math.sqrt(2 * summary.totals.squares.sum() / cell_sizes.sum()), RADII[0]
    )
    for distance, src, dst in sorted(_minimum_spanning_tree(reachability)):
        a, b = cell_to_node[src], cell_to_node[dst]
        nodes[a] = _joined(nodes[a], nodes[b], math.log(distance), min_cluster_size)
        cell_to_node[cell_to_node == b] = a
        if cell_sizes.sum() - nodes[a].users < min_cluster_size:
            root_radius = min(root_radius, distance)
    return sorted(
        map(int, nodes[cell_to_node[0]].ended(math.log(root_radius)).parts),
        reverse=True,
    )


def _minimum_spanning_tree(weights: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """Yield the edges of a minimum spanning tree using Prim's algorithm."""
    unvisited = np.arange(1, len(weights))
    min_weights, parents = weights[0, 1:].copy(), np.zeros(len(unvisited), int)
    while len(unvisited):
        idx = min_weights.argmin()
        vertex = unvisited[idx]
        yield min_weights[idx], parents[idx], vertex
        unvisited, min_weights, parents = (
            np.delete(arr, idx) for arr in (unvisited, min_weights, parents)
        )
        is_closer = weights[vertex, unvisited] < min_weights
        min_weights[is_closer], parents[is_closer] = (
            weights[vertex, unvisited[is_closer]],
            vertex,
        )


def _core_distances(
    matrix: DistributedMatrix, centres: np.ndarray, num_neighbours: int
) -> np.ndarray:
    """Return each centre's smallest radius in ``RADII`` with more than ``num_neighbours`` readers."""

    def count_by_radius(block: Block) -> Arrays:
        bin_indices = np.searchsorted(
            RADII[:-1] ** 2, squared_distances(centres, block.points)
        )
        return [
            np.array([np.bincount(row, block.users, len(RADII)) for row in bin_indices])
        ]

    [counts] = matrix.fold(count_by_radius)
    return RADII[(counts.cumsum(axis=1) > num_neighbours).argmax(axis=1)]


def _cell_distances(matrix: DistributedMatrix, centres: np.ndarray) -> np.ndarray:
    """For each cell pair, return the minimum distance from a reader in one to the other's centre."""

    def compute_min_distances(block: Block) -> Arrays:
        sq_dists = squared_distances(block.points, centres)
        labels = sq_dists.argmin(axis=1)
        cells = range(len(centres))
        return [
            np.array(
                [sq_dists[labels == cell].min(axis=0, initial=np.inf) for cell in cells]
            )
        ]

    [min_sq_dists] = matrix.fold(compute_min_distances, np.minimum)
    return np.sqrt(np.minimum(min_sq_dists, min_sq_dists.T))


def _joined(
    a: _ClusterNode, b: _ClusterNode, log_radius: float, min_cluster_size: int
) -> _ClusterNode:
    smaller, larger = sorted([a, b], key=lambda node: node.users)
    total_users = a.users + b.users
    if larger.users < min_cluster_size:
        return _ClusterNode(total_users, total_users * log_radius)
    if smaller.users < min_cluster_size:
        return replace(
            larger, users=total_users, levels=larger.levels + smaller.users * log_radius
        )
    a, b = a.ended(log_radius), b.ended(log_radius)
    return _ClusterNode(
        total_users,
        total_users * log_radius,
        a.parts + b.parts,
        a.stability + b.stability,
    )
