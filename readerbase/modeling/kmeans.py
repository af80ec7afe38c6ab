"""K-means and bisecting k-means: hard clustering models that assign each reader to one cluster."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np

from readerbase.modeling.geometry import (
    nearer_to_second,
    nearest_centroid,
    squared_distances,
)
from readerbase.modeling.matrix import (
    Arrays,
    Block,
    DistributedMatrix,
    ClusterTotals,
    tally,
)
from readerbase.modeling.summary import MicroClusterSummary
from readerbase.settings import ClusteringSettings

INIT_ATTEMPTS = 5
INIT_ITERATIONS = 20

FitSpecs = Sequence[tuple[MicroClusterSummary, int]]


class Model(Protocol):
    """Interface for models that assign each point to one of ``clusters`` clusters."""

    @property
    def clusters(self) -> int: ...

    def assign(self, points: np.ndarray) -> np.ndarray: ...


class FitResult(NamedTuple):
    """A fitted model, its cluster totals and the loss used to rank restarts."""

    model: Model
    totals: ClusterTotals
    loss: float
    settled: bool = True


class ConvergenceError(RuntimeError):
    """Raised when no restart converges within the maximum number of passes."""


@dataclass(frozen=True, eq=False)
class Centroids:
    """A k-means model that assigns each point to its nearest centre."""

    centres: np.ndarray

    @property
    def clusters(self) -> int:
        return len(self.centres)

    def assign(self, points: np.ndarray) -> np.ndarray:
        return nearest_centroid(points, self.centres)

    def refit(self, totals: ClusterTotals) -> Centroids:
        """Move each centre to its cluster mean, leaving centres of empty clusters unchanged."""
        return Centroids(
            np.where(totals.users[:, None] > 0, totals.means, self.centres)
        )

    def reseed(self, totals: ClusterTotals, summary: MicroClusterSummary) -> Centroids:
        """Move each empty cluster's centre to the anchor with the highest weighted squared error."""
        centres = self.centres.copy()
        non_empty = totals.users > 0
        for cluster in np.flatnonzero(~non_empty):
            min_sq_dists = squared_distances(summary.anchors, centres[non_empty]).min(
                axis=1
            )
            centres[cluster] = summary.anchors[
                (min_sq_dists * summary.totals.users).argmax()
            ]
            non_empty[cluster] = True
        return Centroids(centres)


@dataclass(frozen=True, eq=False)
class SplitTree:
    """A sequence of binary splits. Split ``i`` moves the points of cluster ``parents[i]`` that are
    nearer to the second centre in ``halves[i]`` into the new cluster ``i + 1``."""

    parents: np.ndarray
    halves: np.ndarray

    @property
    def clusters(self) -> int:
        return len(self.parents) + 1

    def assign(self, points: np.ndarray) -> np.ndarray:
        labels = np.zeros(len(points), int)
        for split, goes_right in enumerate(nearer_to_second(points, self.halves)):
            labels[goes_right & (labels == self.parents[split])] = split + 1
        return labels

    def cut_to(self, clusters: int) -> SplitTree:
        return SplitTree(self.parents[: clusters - 1], self.halves[: clusters - 1])

    def refit(self, totals: ClusterTotals) -> SplitTree:
        """Run one 2-means update for all splits at once, aggregating leaf totals bottom-up."""
        users = totals.users.copy()
        sums = totals.sums.copy()
        halves = self.halves.copy()
        for split in reversed(range(len(self.parents))):
            parent = self.parents[split]
            children = [parent, split + 1]
            halves[split] = sums[children] / np.maximum(users[children, None], 1)
            users[parent], sums[parent] = users[children].sum(), sums[children].sum(
                axis=0
            )
        return SplitTree(self.parents, halves)

    def reseed(self, totals: ClusterTotals, summary: MicroClusterSummary) -> SplitTree:
        """Keep the splits before the first one with an empty child, and rebuild the rest."""
        users = totals.users.copy()
        valid_splits = len(self.parents)
        for split in reversed(range(len(self.parents))):
            children = [self.parents[split], split + 1]
            valid_splits = valid_splits if users[children].all() else split
            users[children[0]] = users[children].sum()
        rng = np.random.default_rng(summary.seed)
        pruned_tree = self.cut_to(valid_splits + 1)
        return _init_split_tree(
            summary.anchors, summary.totals.users, self.clusters, rng, pruned_tree
        )


def fit_kmeans(
    matrix: DistributedMatrix, plans: FitSpecs, settings: ClusteringSettings
) -> list[FitResult]:
    """Fit k-means for each (summary, cluster count) pair."""
    models = [init_model(seed_centroids, *plan) for plan in plans]
    return settle(matrix, models, plans, settings)


def fit_bisecting(
    matrix: DistributedMatrix, plans: FitSpecs, settings: ClusteringSettings
) -> list[FitResult]:
    """Fit bisecting k-means for each (summary, cluster count) pair.

    Trees from the same summary share their initial splits, so only the largest is initialized.
    """
    max_clusters = max(clusters for _, clusters in plans)
    summaries = {summary.seed: summary for summary, _ in plans}
    trees = {
        seed: init_model(_init_split_tree, summary, max_clusters)
        for seed, summary in summaries.items()
    }
    models = [trees[summary.seed].cut_to(clusters) for summary, clusters in plans]
    return settle(matrix, models, plans, settings)


def refine(
    matrix: DistributedMatrix, centres: np.ndarray, max_passes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run up to ``max_passes`` k-means iterations; return the final centres and last cluster sizes."""
    model = Centroids(centres)
    users = np.zeros(len(centres))
    for _ in range(max_passes):
        totals = cluster_totals(matrix, [model])
        if not totals:
            break
        previous = model
        model = model.refit(totals[0])
        users = totals[0].users
        if np.array_equal(model.centres, previous.centres):
            break
    return model.centres, users


def cluster_totals(
    matrix: DistributedMatrix, models: Sequence[Model]
) -> list[ClusterTotals]:
    """Compute the cluster totals of every model in a single pass."""

    def aggregate_block(block: Block) -> Arrays:
        points, users, _ = block
        return [
            tally(points, users, model.assign(points), model.clusters)
            for model in models
        ]

    return [ClusterTotals.of(table) for table in matrix.fold(aggregate_block)]


def settle(
    matrix: DistributedMatrix,
    models: Sequence[Centroids | SplitTree],
    plans: FitSpecs,
    settings: ClusteringSettings,
) -> list[FitResult]:
    """Alternate assignment and update steps until each model converges, reseeding empty clusters."""
    fits = [
        _make_fit_result(model, totals)
        for model, totals in zip(models, cluster_totals(matrix, models))
    ]

    def update_model(idx: int) -> Model:
        (model, totals, *_), (summary, _) = fits[idx], plans[idx]
        return (
            model.refit(totals) if totals.users.all() else model.reseed(totals, summary)
        )

    unconverged = list(range(len(fits)))
    for _ in range(settings.max_passes):
        if not unconverged:
            break
        model_pairs = [(fits[i].model, update_model(i)) for i in unconverged]
        still_unconverged = []
        for idx, (fit, num_reassigned) in zip(
            unconverged, _run_iteration(matrix, model_pairs)
        ):
            users = fits[idx].totals.users
            if num_reassigned > settings.settled_share * users.sum() or not users.all():
                fits[idx] = fit
                still_unconverged.append(idx)
        unconverged = still_unconverged
    return [
        fit._replace(settled=idx not in unconverged) for idx, fit in enumerate(fits)
    ]


def _run_iteration(
    matrix: DistributedMatrix, model_pairs: Sequence[tuple[Model, Model]]
) -> list[tuple[FitResult, float]]:
    """For each (previous, updated) model pair, return the updated fit and reassigned reader count."""

    def aggregate_block(block: Block) -> Arrays:
        reassigned_counts, tables = [], []
        for previous, updated in model_pairs:
            labels = updated.assign(block.points)
            reassigned_counts.append(
                block.users[labels != previous.assign(block.points)].sum()
            )
            tables.append(tally(block.points, block.users, labels, updated.clusters))
        return [np.array(reassigned_counts), *tables]

    reassigned_counts, *tables = matrix.fold(aggregate_block)
    fits = [
        _make_fit_result(updated, ClusterTotals.of(table))
        for (_, updated), table in zip(model_pairs, tables)
    ]
    return list(zip(fits, reassigned_counts))


def _make_fit_result(model: Model, totals: ClusterTotals) -> FitResult:
    return FitResult(model, totals, totals.costs.sum())


def init_model(init_fn: Callable, summary: MicroClusterSummary, clusters: int) -> Model:
    """Initialize a model from the micro-cluster means, falling back to the anchors if any cluster
    has no anchor. Anchors are actual readers, so no cluster starts empty."""
    clusters = min(clusters, len(summary.anchors))
    for points in (summary.totals.means, summary.anchors):
        model = init_fn(
            points, summary.totals.users, clusters, np.random.default_rng(summary.seed)
        )
        if len(set(model.assign(summary.anchors))) == clusters:
            break
    return model


def seed_centroids(
    points: np.ndarray, users: np.ndarray, clusters: int, rng: np.random.Generator
) -> Centroids:
    """Run weighted k-means on micro-clusters several times and return the lowest-cost model."""
    fits = []
    for _ in range(INIT_ATTEMPTS):
        model = Centroids(_kmeans_plus_plus(points, users, clusters, rng))
        for _ in range(INIT_ITERATIONS):
            totals = ClusterTotals.of(
                tally(points, users, model.assign(points), model.clusters)
            )
            previous, model = model, model.refit(totals)
            if np.array_equal(model.centres, previous.centres):
                break
        fits.append(_make_fit_result(model, totals))
    return min(fits, key=lambda fit: fit.loss).model


def _kmeans_plus_plus(
    points: np.ndarray, users: np.ndarray, clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Select initial centres with greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
    centre_indices = [rng.choice(len(points), p=users / users.sum())]
    min_sq_dists = squared_distances(points, points[centre_indices])[:, 0]
    while len(centre_indices) < clusters and min_sq_dists.any():
        candidates = rng.choice(
            len(points), INIT_ATTEMPTS, p=min_sq_dists * users / (min_sq_dists @ users)
        )
        candidate_sq_dists = np.minimum(
            min_sq_dists[:, None], squared_distances(points, points[candidates])
        )
        best = (users @ candidate_sq_dists).argmin()
        centre_indices.append(candidates[best])
        min_sq_dists = candidate_sq_dists[:, best]
    return points[centre_indices]


def _init_split_tree(
    points: np.ndarray,
    users: np.ndarray,
    clusters: int,
    rng: np.random.Generator,
    stump: SplitTree | None = None,
) -> SplitTree:
    """Build a tree on micro-clusters by greedily applying the split that reduces the cost most."""
    labels = stump.assign(points) if stump else np.zeros(len(points), int)
    parents, halves = ([*stump.parents], [*stump.halves]) if stump else ([], [])

    def find_best_split(cluster: int) -> tuple[float, np.ndarray, np.ndarray]:
        members = np.flatnonzero(labels == cluster)
        if not len(members):
            return -np.inf, points[members], members
        split_model = seed_centroids(points[members], users[members], 2, rng)
        child_labels = split_model.assign(points[members])
        table = tally(points[members], users[members], child_labels, 2)
        parent_totals = ClusterTotals.of(table.sum(axis=0, keepdims=True))
        child_totals = ClusterTotals.of(table)
        gain = (
            parent_totals.costs.sum() - child_totals.costs.sum()
            if child_totals.users.all()
            else -np.inf
        )
        return gain, split_model.centres, members[child_labels == 1]

    candidates = {
        cluster: find_best_split(cluster) for cluster in range(len(parents) + 1)
    }
    for new_cluster in range(len(parents) + 1, clusters):
        parent = max(candidates, key=lambda cluster: candidates[cluster][0])
        gain, centres, reassigned = candidates[parent]
        if gain == -np.inf:
            break
        labels[reassigned] = new_cluster
        parents.append(parent)
        halves.append(centres)
        candidates |= {
            parent: find_best_split(parent),
            new_cluster: find_best_split(new_cluster),
        }
    return SplitTree(np.array(parents, int), np.array(halves))
