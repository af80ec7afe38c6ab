"""Fit, apply and serialize audience clustering models."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession

from readerbase.modeling.geometry import map_feature_vectors, squared_norms
from readerbase.modeling.kmeans import (
    Centroids,
    FitResult,
    Model,
    SplitTree,
    ConvergenceError,
    fit_bisecting,
    fit_kmeans,
    refine,
)
from readerbase.modeling.matrix import DistributedMatrix, feature_matrix
from readerbase.modeling.mixture import Mixture, fit_mixture
from readerbase.modeling.scaling import DIMENSIONS, Scaler, fit_scaler
from readerbase.modeling.summary import MicroClusterSummary, summarize
from readerbase.operators.frames import aggregate, from_records, project
from readerbase.settings import DEFAULTS, ClusteringSettings
from readerbase.sources.store_schema import MODEL_FEATURES

_FITTERS = {"kmeans": fit_kmeans, "bisecting_kmeans": fit_bisecting, "gmm": fit_mixture}
_MODEL_TYPES = {"kmeans": Centroids, "bisecting_kmeans": SplitTree, "gmm": Mixture}
_SAVED_MODEL_SCHEMA = (
    "algorithm string, clusters int, scaler_mean array<double>, scaler_std array<double>,"
    " centroids array<array<double>>, cluster_users array<bigint>, cost double,"
    " model_groups array<int>, parameters string"
)


@dataclass(frozen=True, eq=False)
class Clustering:
    """A fitted model, with its non-empty clusters numbered from 0 by descending size.

    ``groups`` lists the model's internal labels in cluster id order, with empty clusters last, and
    ``centroids`` are the cluster means. Empty input yields no model and no clusters.
    """

    algorithm: str
    scaler: Scaler
    model: Model | None
    groups: np.ndarray
    centroids: np.ndarray
    users: np.ndarray
    cost: float

    def assign(self, points: np.ndarray) -> np.ndarray:
        """Return the cluster id of each z-score vector."""
        if self.model is None:
            return np.zeros(len(points), int)
        return np.argsort(self.groups)[self.model.assign(points)]

    def cluster_id(self) -> Column:
        """Return a column that computes the cluster id of each feature store row."""
        ids = map_feature_vectors(
            lambda vectors: self.assign(self.scaler.scale(vectors))[:, None]
        )
        return ids[0].cast("int")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the clustering to a single-row DataFrame that ``from_row`` can restore."""
        return from_records(spark, [self.to_record()], _SAVED_MODEL_SCHEMA)

    def to_record(self) -> dict:
        model_params = vars(self.model) if self.model else {}
        return {
            "algorithm": self.algorithm,
            "clusters": len(self.centroids),
            "scaler_mean": self.scaler.mean.tolist(),
            "scaler_std": self.scaler.std.tolist(),
            "centroids": self.centroids.tolist(),
            "cluster_users": self.users.tolist(),
            "cost": self.cost,
            "model_groups": self.groups.tolist(),
            "parameters": json.dumps(
                {name: array.tolist() for name, array in model_params.items()}
            ),
        }

    @classmethod
    def from_row(cls, row: Row) -> Clustering:
        model_params = {
            name: np.array(values)
            for name, values in json.loads(row.parameters).items()
        }
        return cls(
            row.algorithm,
            Scaler(np.array(row.scaler_mean), np.array(row.scaler_std)),
            _MODEL_TYPES[row.algorithm](**model_params) if model_params else None,
            np.array(row.model_groups, int),
            np.array(row.centroids).reshape(-1, DIMENSIONS),
            np.array(row.cluster_users, int),
            row.cost,
        )


def build_restart_summaries(
    matrix: DistributedMatrix, settings: ClusteringSettings
) -> list[MicroClusterSummary]:
    """Build one micro-cluster summary per restart, sized for the largest configured k."""
    max_clusters = max(settings.clusters, settings.k_max)
    return summarize(matrix, settings.seeds, max(settings.anchors, 12 * max_clusters))


def fit_restarts(
    matrix: DistributedMatrix,
    summaries: Sequence[MicroClusterSummary],
    algorithm: str,
    cluster_counts: Sequence[int],
    settings: ClusteringSettings,
) -> dict[int, list[FitResult]]:
    """Return one fit per summary for each cluster count, best first. All fits share data passes."""
    if algorithm not in _FITTERS:
        raise ValueError(
            f"unknown algorithm {algorithm!r}; choose from {sorted(_FITTERS)}"
        )
    fit_specs = [
        (summary, clusters) for clusters in cluster_counts for summary in summaries
    ]
    fits_by_k = {clusters: [] for clusters in cluster_counts}
    for (_, clusters), fit in zip(
        fit_specs, _FITTERS[algorithm](matrix, fit_specs, settings)
    ):
        fits_by_k[clusters].append(fit)
    if unconverged := [
        k for k, fits in fits_by_k.items() if not any(fit.settled for fit in fits)
    ]:
        raise ConvergenceError(
            f"{algorithm} with {unconverged} clusters did not settle in {settings.max_passes} passes"
        )
    # Compare in float32 so equivalent restarts tie despite rounding error; the earlier seed wins.
    return {
        k: sorted(fits, key=lambda fit: (not fit.settled, np.float32(fit.loss)))
        for k, fits in fits_by_k.items()
    }


def fit_clustering(
    readers: DataFrame, settings: ClusteringSettings = DEFAULTS.clustering
) -> Clustering:
    """Scale the feature store rows, fit the configured algorithm and return the best restart."""
    scaler = fit_scaler(readers)
    algorithm = settings.algorithm
    k = settings.clusters
    with feature_matrix(readers, scaler) as matrix:
        summaries = build_restart_summaries(matrix, settings)
        if not summaries:
            empty = np.empty(0, int)
            return Clustering(
                algorithm, scaler, None, empty, np.empty((0, DIMENSIONS)), empty, 0.0
            )
        model, totals, *_ = fit_restarts(matrix, summaries, algorithm, [k], settings)[
            k
        ][0]
    groups = _order_clusters_by_size(readers, scaler, model, totals.users)
    non_empty = groups[: np.count_nonzero(totals.users)]
    sizes = totals.users[non_empty].astype(int)
    cost = float(totals.costs.sum())
    return Clustering(
        algorithm, scaler, model, groups, totals.means[non_empty], sizes, cost
    )


def _order_clusters_by_size(
    readers: DataFrame, scaler: Scaler, model: Model, sizes: np.ndarray
) -> np.ndarray:
    """Sort the model's labels by descending cluster size, breaking ties by smallest user id."""
    min_user_ids = {}
    if len(set(sizes[sizes > 0])) < np.count_nonzero(sizes):
        label_col = map_feature_vectors(
            lambda vectors: model.assign(scaler.scale(vectors))[:, None]
        )
        labeled_df = readers.select("user_id", label_col[0].alias("model_group"))
        min_user_ids = dict(
            aggregate(labeled_df, "model_group", first="min(user_id)").collect()
        )
    order = sorted(
        range(len(sizes)),
        key=lambda label: (-sizes[label], min_user_ids.get(label, "")),
    )
    return np.array(order)


def assign_clusters(readers: DataFrame, clustering: Clustering) -> DataFrame:
    """Return the cluster id and ``distance`` to its centroid for each reader in the training data."""

    def predict_with_distance(vectors: np.ndarray) -> np.ndarray:
        points = clustering.scaler.scale(vectors)
        ids = clustering.assign(points)
        return np.column_stack(
            [ids, np.sqrt(squared_norms(points - clustering.centroids[ids]))]
        )

    assignments_df = readers.select(
        "user_id", map_feature_vectors(predict_with_distance).alias("place")
    )
    return project(
        assignments_df, "user_id", cluster_id="int(place[0])", distance="place[1]"
    )


def assign_memberships(
    readers: DataFrame, mixture: Clustering, components: int
) -> DataFrame:
    """Return each reader's likeliest component and ``probabilities``, padded to ``components``."""

    def predict_proba(vectors: np.ndarray) -> np.ndarray:
        probabilities = mixture.model.memberships(mixture.scaler.scale(vectors))[
            :, mixture.groups
        ]
        return np.pad(probabilities, [(0, 0), (0, components - len(mixture.groups))])

    memberships_df = readers.select(
        "user_id", map_feature_vectors(predict_proba).alias("probabilities")
    )
    argmax_expr = (
        "int(array_position(probabilities, array_max(probabilities)) - 1) AS cluster_id"
    )
    return memberships_df.selectExpr("user_id", argmax_expr, "probabilities")


def refine_centroids(
    readers: DataFrame, scaler: Scaler, centroids: np.ndarray, max_passes: int = 20
) -> DataFrame:
    """Warm-start k-means on these readers from saved centroids, preserving cluster ids.

    Return one row per cluster and feature, with the cluster size and the distance its centroid
    ``moved``.
    """
    records = []
    if len(centroids):
        with feature_matrix(readers, scaler) as matrix:
            refined, sizes = refine(matrix, centroids, max_passes)
        shifts = np.sqrt(squared_norms(refined - centroids))
        records = [
            {
                "cluster_id": cluster,
                "feature": MODEL_FEATURES[feature_idx],
                "centroid_value": value,
                "users": int(sizes[cluster]),
                "moved": shifts[cluster],
            }
            for (cluster, feature_idx), value in np.ndenumerate(refined)
        ]
    schema = "cluster_id int, feature string, centroid_value double, users bigint, moved double"
    return from_records(readers.sparkSession, records, schema)
