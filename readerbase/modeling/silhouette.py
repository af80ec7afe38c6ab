"""The mean Euclidean silhouette (Rousseeuw, 1987), the quality gate for publishing a model.

Spark's built-in evaluator uses squared distances, for which the 0.30 threshold is not valid. The
Euclidean form takes quadratic time, so it is computed exactly on a uniform sample of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from readerbase.modeling.geometry import squared_distances, to_matrix
from readerbase.modeling.scaling import (
    FEATURE_VECTOR_EXPR,
    Scaler,
    filter_eligible,
    fit_scaler,
)
from readerbase.operators.frames import aggregate, from_records, project
from readerbase.settings import DEFAULTS, ClusteringSettings

# Hard limit regardless of settings, because the sample is broadcast at 368 bytes per reader.
MAX_SAMPLE_SIZE = 250_000
READERS_PER_TASK = 1_024
TILE_SIZE = 256


def draw_sample(
    readers: DataFrame, user_count: int, settings: ClusteringSettings, *columns: str
) -> pa.Table:
    """Sample the ``user_count`` readers uniformly, with the unscaled ``vector`` and ``columns``."""
    size = settings.silhouette_sample
    if size > MAX_SAMPLE_SIZE:
        raise ValueError(
            f"a silhouette sample holds at most {MAX_SAMPLE_SIZE} readers, not {size}"
        )
    hash_expr = (
        f"shiftrightunsigned(xxhash64('silhouette', {settings.seed}, user_id), 2)"
    )
    hashed_df = project(
        readers, "user_id", *columns, draw=hash_expr, vector=FEATURE_VECTOR_EXPR
    )
    # The smallest hashes fall below this threshold, with a margin of ten standard deviations.
    # Without this pre-filter, every task would return a full-size sample.
    fraction = min(1.0, (size + 10 * math.sqrt(size) + 100) / max(user_count, 1))
    candidates_df = hashed_df.filter(f"draw <= {math.ceil(fraction * 2**62)}")
    return candidates_df.orderBy("draw", "user_id").limit(size).toArrow()


def scale_sample(sample: pa.Table, scaler: Scaler) -> np.ndarray:
    return scaler.scale(to_matrix(sample["vector"].combine_chunks()))


def mean_silhouettes(
    spark: SparkSession, points: np.ndarray, labelings: Sequence[np.ndarray]
) -> list[float | None]:
    """Return the mean silhouette per labeling, or None for one with fewer than two clusters.

    Each task scores a slice of the sample. Distances are materialized one tile at a time and
    reused across all labelings.
    """
    encoded_labelings = [
        np.unique(labels, return_inverse=True)[1] for labels in labelings
    ]
    valid_labelings = {
        i: labels for i, labels in enumerate(encoded_labelings) if labels.any()
    }
    if not valid_labelings:
        return [None] * len(labelings)
    broadcast = spark.sparkContext.broadcast((points, valid_labelings))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_points, labelings_by_index = broadcast.value
        for start in (start for batch in batches for start in batch["id"].to_pylist()):
            row_slice = slice(start, start + READERS_PER_TASK)
            totals = _silhouette_sums(
                all_points, list(labelings_by_index.values()), row_slice
            )
            yield pa.record_batch(
                {"labeling": list(labelings_by_index), "total": totals}
            )

    offsets_df = spark.range(
        0, len(points), READERS_PER_TASK, -(-len(points) // READERS_PER_TASK)
    )
    try:
        partial_sums = offsets_df.mapInArrow(
            score_partition, "labeling bigint, total double"
        ).collect()
    finally:
        broadcast.unpersist()
    means = {
        i: math.fsum(row.total for row in partial_sums if row.labeling == i)
        / len(points)
        for i in valid_labelings
    }
    return [means.get(i) for i in range(len(labelings))]


def _silhouette_sums(
    points: np.ndarray, labelings: list[np.ndarray], row_slice: slice
) -> list[float]:
    """Sum the silhouette coefficients of the points in ``row_slice``, for each labeling."""
    cluster_ids = [np.arange(labels.max() + 1) for labels in labelings]
    distance_sums = 0
    for start in range(0, len(points), TILE_SIZE):
        tile = slice(start, start + TILE_SIZE)
        one_hot = np.hstack(
            [labels[tile, None] == ids for labels, ids in zip(labelings, cluster_ids)]
        )
        squared = squared_distances(points[row_slice], points[tile])
        distance_sums += np.sqrt(squared, out=squared) @ one_hot.astype(float)

    totals = []
    end_offsets = np.cumsum([len(ids) for ids in cluster_ids])
    for labels, cluster_sums in zip(
        labelings, np.hsplit(distance_sums, end_offsets[:-1])
    ):
        sizes = np.bincount(labels)
        intra_index = (np.arange(len(cluster_sums)), labels[row_slice])
        peer_counts = sizes[labels[row_slice]] - 1
        intra_distance = cluster_sums[intra_index] / np.maximum(peer_counts, 1)
        mean_distances = cluster_sums / sizes
        mean_distances[intra_index] = np.inf
        inter_distance = mean_distances.min(axis=1)
        denominator = np.maximum(intra_distance, inter_distance)
        is_valid = (peer_counts > 0) & (denominator > 0)
        totals.append(
            float(
                (
                    (inter_distance - intra_distance)[is_valid] / denominator[is_valid]
                ).sum()
            )
        )
    return totals


def stored_silhouette(
    store: DataFrame, settings: ClusteringSettings = DEFAULTS.clustering
) -> DataFrame:
    """Return one row with the stored clusters' silhouette and whether it meets the threshold."""
    readers = filter_eligible(store, settings)
    clustered_df = readers.filter("cluster_id IS NOT NULL")
    sizes = [
        row.users
        for row in aggregate(clustered_df, "cluster_id", users="count(*)").collect()
    ]
    sample = draw_sample(clustered_df, sum(sizes), settings, "cluster_id")
    points = scale_sample(sample, fit_scaler(readers))
    [silhouette] = mean_silhouettes(
        store.sparkSession, points, [sample["cluster_id"].to_numpy()]
    )
    record = {
        "users": sum(sizes),
        "clusters": len(sizes),
        "sample_size": len(points),
        "silhouette": silhouette,
        "passed": silhouette is not None and silhouette >= settings.min_silhouette,
    }
    schema = "users bigint, clusters bigint, sample_size bigint, silhouette double, passed boolean"
    return from_records(store.sparkSession, [record], schema)
