"""Gaussian mixtures with full covariances, fitted by expectation-maximization (EM).

Some features are copies or sums of others, so the fit runs on principal axes, computed in one pass
from the Gram matrix. A Gaussian's log-density is linear in a point's *moment terms*: 1, its
coordinates and their pairwise products. Each later pass therefore needs only two matrix products
per block, shared by all mixtures.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np

from readerbase.modeling.kmeans import (
    FitResult,
    FitSpecs,
    cluster_totals,
    seed_centroids,
    init_model,
)
from readerbase.modeling.matrix import Arrays, Block, DistributedMatrix
from readerbase.modeling.summary import MicroClusterSummary
from readerbase.settings import ClusteringSettings

# Variance floor in z-score space, applied in every direction. Many features are flags or zeros
# within a persona; without a floor, a component would collapse onto them and its likelihood would
# be unbounded.
MIN_VARIANCE = 0.05
INITIAL_VARIANCE = 0.25


@dataclass(frozen=True, eq=False)
class Mixture:
    """A Gaussian mixture: mixing weights (``shares``), and means and covariances on ``axes``."""

    axes: np.ndarray
    shares: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    @property
    def clusters(self) -> int:
        return len(self.shares)

    @property
    def coefficients(self) -> np.ndarray:
        """One column per component, mapping a point's moment terms to its weighted log-density."""
        precisions = np.linalg.inv(self.covariances)
        linear = np.einsum("kij,kj->ki", precisions, self.means)
        log_det = np.linalg.slogdet(2 * np.pi * self.covariances)[1]
        constant = (
            np.log(self.shares) - (log_det + (linear * self.means).sum(axis=1)) / 2
        )
        i, j = np.triu_indices(self.axes.shape[1])
        return np.column_stack(
            [constant, linear, -precisions[:, i, j] / (1 + (i == j))]
        ).T

    def assign(self, points: np.ndarray) -> np.ndarray:
        return self._log_densities(points, np.matmul).argmax(axis=1)

    def memberships(self, points: np.ndarray) -> np.ndarray:
        """Return membership probabilities, identical for equal points at any batch position."""
        return _softmax_with_logsumexp(
            self._log_densities(points, partial(np.einsum, "ij,jk->ik"))
        )[0]

    @classmethod
    def maximize(cls, axes: np.ndarray, moment_sums: np.ndarray) -> Mixture:
        """Run the M-step: estimate a mixture from each component's weighted moment sums."""
        counts = np.maximum(moment_sums[:, 0], 1e-12)
        num_dims = axes.shape[1]
        means, products = np.hsplit(moment_sums[:, 1:] / counts[:, None], [num_dims])
        second_moments, (i, j) = np.empty(
            (len(moment_sums), num_dims, num_dims)
        ), np.triu_indices(num_dims)
        second_moments[:, i, j] = second_moments[:, j, i] = products
        variances, eigenvectors = np.linalg.eigh(
            second_moments - means[:, :, None] * means[:, None]
        )
        scaled_vectors = eigenvectors * np.maximum(variances, MIN_VARIANCE)[:, None]
        return cls(
            axes,
            counts / counts.sum(),
            means,
            scaled_vectors @ eigenvectors.swapaxes(1, 2),
        )

    def _log_densities(self, points: np.ndarray, matmul: Callable) -> np.ndarray:
        return matmul(_moment_terms(matmul(points, self.axes)), self.coefficients)


def principal_axes(matrix: DistributedMatrix) -> np.ndarray:
    """Return the principal axes with variance above ``MIN_VARIANCE`` as columns, largest first.

    Z-scores have mean 0, so their covariance is the Gram matrix divided by the reader count.
    """

    def compute_gram(block: Block) -> Arrays:
        return [block.users.sum(), (block.points.T * block.users) @ block.points]

    user_count, gram = matrix.fold(compute_gram)
    variances, eigenvectors = np.linalg.eigh(gram / user_count)
    return eigenvectors[:, ::-1][
        :, : max(np.count_nonzero(variances > MIN_VARIANCE), 1)
    ].copy()


def fit_mixture(
    matrix: DistributedMatrix, plans: FitSpecs, settings: ClusteringSettings
) -> list[FitResult]:
    """Fit a mixture per (summary, component count) pair; the loss is negative log-likelihood."""
    if not plans:
        return []
    axes = principal_axes(matrix)
    mixtures = [_init_mixture(axes, *plan) for plan in plans]
    log_likelihoods = [-np.inf] * len(plans)
    active = list(range(len(plans)))
    for _ in range(settings.max_passes):
        if not active:
            break
        updates = _em_step(matrix, axes, [mixtures[index] for index in active])
        still_active = []
        for index, (log_likelihood, mixture) in zip(active, updates):
            if log_likelihood - log_likelihoods[index] >= settings.settled_gain:
                mixtures[index] = mixture
                still_active.append(index)
            log_likelihoods[index] = log_likelihood
        active = still_active
    results = zip(mixtures, cluster_totals(matrix, mixtures), log_likelihoods)
    return [
        FitResult(mixture, totals, -log_likelihood, settled=index not in active)
        for index, (mixture, totals, log_likelihood) in enumerate(results)
    ]


def _init_mixture(
    axes: np.ndarray, summary: MicroClusterSummary, num_components: int
) -> Mixture:
    centroids = init_model(seed_centroids, summary, num_components).centres
    covariances = np.tile(
        INITIAL_VARIANCE * np.eye(axes.shape[1]), (len(centroids), 1, 1)
    )
    return Mixture(
        axes, np.full(len(centroids), 1 / len(centroids)), centroids @ axes, covariances
    )


def _em_step(
    matrix: DistributedMatrix, axes: np.ndarray, mixtures: Sequence[Mixture]
) -> list[tuple[float, Mixture]]:
    """Run one EM iteration; return each mixture's log-likelihood per reader and its update."""
    coefficients = np.hstack([mixture.coefficients for mixture in mixtures])
    offsets = np.cumsum([mixture.clusters for mixture in mixtures])[:-1]

    def compute_sufficient_stats(block: Block) -> Arrays:
        moments = _moment_terms(block.points @ axes)
        memberships, log_probs = zip(
            *map(_softmax_with_logsumexp, np.hsplit(moments @ coefficients, offsets))
        )
        moment_sums = (np.hstack(memberships).T * block.users) @ moments
        return [block.users.sum(), np.array(log_probs) @ block.users, moment_sums]

    user_count, log_likelihoods, moment_sums = matrix.fold(compute_sufficient_stats)
    updated = (
        Mixture.maximize(axes, mixture_sums)
        for mixture_sums in np.vsplit(moment_sums, offsets)
    )
    return list(zip(log_likelihoods / user_count, updated))


def _moment_terms(points: np.ndarray) -> np.ndarray:
    products = (points[:, [axis]] * points[:, axis:] for axis in range(points.shape[1]))
    return np.column_stack([np.ones(len(points)), points, *products])


def _softmax_with_logsumexp(log_densities: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row-wise softmax and log-sum-exp. Numerically stable for extreme outliers."""
    row_max = log_densities.max(axis=1, keepdims=True)
    densities = np.exp(log_densities - row_max)
    total = densities.sum(axis=1, keepdims=True)
    return densities / total, (row_max + np.log(total))[:, 0]
