"""A fixed-size micro-cluster summary of the feature matrix, used to initialize every fit.

Anchors are sampled as in k-means|| (Bahmani et al., 2012): first uniformly, then in proportion to
the squared distance from the existing anchors, which captures small and distant groups. Each reader
is then assigned to the micro-cluster of the nearest anchor. A fit initialized from micro-clusters
has nearly converged before its first pass over the readers.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from readerbase.modeling.geometry import squared_distances
from readerbase.modeling.matrix import (
    Arrays,
    Block,
    DistributedMatrix,
    ClusterTotals,
    tally,
)
from readerbase.modeling.scaling import DIMENSIONS

SAMPLING_ROUNDS = 3


class MicroClusterSummary(NamedTuple):
    """Micro-clusters, each with an anchor vector sampled from the data and its readers' totals.

    There is one per distinct vector in the matrix, up to the number of anchors sampled.
    """

    seed: int
    anchors: np.ndarray
    totals: ClusterTotals


def summarize(
    matrix: DistributedMatrix, seeds: Sequence[int], size: int
) -> list[MicroClusterSummary]:
    """Build an independent summary per seed in a few shared passes; none for an empty matrix."""
    anchors = [np.empty((0, DIMENSIONS)) for _ in seeds]
    for round_index in range(SAMPLING_ROUNDS):
        generators = [np.random.default_rng([seed, round_index]) for seed in seeds]
        new_anchors = _sample_anchors(
            matrix, anchors, generators, -(-size // SAMPLING_ROUNDS)
        )
        if not any(map(len, new_anchors)):
            break
        anchors = [np.vstack(pair) for pair in zip(anchors, new_anchors)]

    def aggregate_block(block: Block) -> Arrays:
        labelings = [
            squared_distances(block.points, anchor_set).argmin(axis=1)
            for anchor_set in anchors
        ]
        return [
            tally(block.points, block.users, labels, len(anchor_set))
            for labels, anchor_set in zip(labelings, anchors)
        ]

    summaries = []
    for seed, anchor_set, table in zip(seeds, anchors, matrix.fold(aggregate_block)):
        non_empty = ClusterTotals.of(table).users > 0
        summaries.append(
            MicroClusterSummary(
                seed, anchor_set[non_empty], ClusterTotals.of(table[non_empty])
            )
        )
    return summaries


def _sample_anchors(
    matrix: DistributedMatrix,
    anchors: Arrays,
    generators: Sequence[np.random.Generator],
    count: int,
) -> Arrays:
    """Draw up to ``count`` anchors per generator by weighted reservoir sampling.

    Keeps the points with the smallest exponential keys (Efraimidis and Spirakis, 2006).
    """
    multipliers = [
        rng.integers(2**64, dtype=np.uint64) | np.uint64(1) for rng in generators
    ]

    def take_smallest_keys(*reservoirs: np.ndarray) -> np.ndarray:
        candidates = np.vstack(reservoirs)
        return candidates[np.argsort(candidates[:, 0], kind="stable")[:count]]

    def build_reservoir(
        block: Block, anchor_set: np.ndarray, multiplier: np.uint64
    ) -> np.ndarray:
        weights = (
            squared_distances(block.points, anchor_set).min(axis=1)
            if len(anchor_set)
            else 1.0
        )
        weights = weights * block.users
        uniform = ((block.tickets * multiplier >> np.uint64(12)) + 0.5) / 2**52
        has_weight = weights > 0
        keys = -np.log(uniform[has_weight]) / weights[has_weight]
        return take_smallest_keys(np.column_stack([keys, block.points[has_weight]]))

    def sample_block(block: Block) -> Arrays:
        return [
            build_reservoir(block, anchor_set, multiplier)
            for anchor_set, multiplier in zip(anchors, multipliers)
        ]

    return [
        reservoir[:, 1:] for reservoir in matrix.fold(sample_block, take_smallest_keys)
    ]
