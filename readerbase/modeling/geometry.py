"""Vectorized distance operations that Spark tasks apply to batches of rows.

These run in NumPy over Arrow batches because Spark interprets array lambdas element by element,
which is several times slower for 46 dimensions.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from readerbase.modeling.scaling import DIMENSIONS, FEATURE_VECTOR_EXPR

# Tolerance for floating-point error in matrix products, relative to the squared norms.
DISTANCE_EPSILON = 1e-13


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert an Arrow column of feature vectors to a NumPy matrix with one vector per row."""
    return vectors.flatten().to_numpy().reshape(len(vectors), DIMENSIONS)


def map_feature_vectors(batch_fn: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Return an array column that applies ``batch_fn`` to the store's unscaled feature vectors."""

    @arrow_udf("array<double>")
    def reader_values(vectors: pa.Array) -> pa.Array:
        rows = batch_fn(to_matrix(vectors)).astype(float)
        offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
        return pa.ListArray.from_arrays(offsets, rows.ravel())

    # Mark the UDF nondeterministic so the optimizer does not repeat it wherever its result is used.
    return reader_values.asNondeterministic()(expr(FEATURE_VECTOR_EXPR))


def squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Compute full-precision Euclidean distances to a small number of centres."""
    sq_dists = np.array([squared_norms(points - centre) for centre in centres])
    return np.sqrt(sq_dists.reshape(len(centres), len(points)).T)


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances in one matrix product. Identical points give exactly 0."""
    left = [
        -2 * points,
        (1 - DISTANCE_EPSILON) * squared_norms(points),
        np.ones(len(points)),
    ]
    right = [
        others,
        np.ones(len(others)),
        (1 - DISTANCE_EPSILON) * squared_norms(others),
    ]
    sq_dists = np.column_stack(left) @ np.column_stack(right).T
    return np.maximum(sq_dists, 0, out=sq_dists)


def nearest_centroid(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return each point's nearest centre index. Ties go to the first, regardless of batching."""
    centre_norms = squared_norms(centres)
    relative_dists = centre_norms - 2 * (points @ centres.T)
    tolerance = DISTANCE_EPSILON * (squared_norms(points) + centre_norms.max())
    return (relative_dists <= (relative_dists.min(axis=1) + tolerance)[:, None]).argmax(
        axis=1
    )


def nearer_to_second(points: np.ndarray, centre_pairs: np.ndarray) -> np.ndarray:
    """Return a mask per centre pair of the points nearer to the second. Ties go to the first."""
    first, second = centre_pairs.reshape(-1, 2, points.shape[1]).swapaxes(0, 1)
    first_norms = squared_norms(first)[:, None]
    second_norms = squared_norms(second)[:, None]
    margin = 2 * (second - first) @ points.T + (first_norms - second_norms)
    return margin > DISTANCE_EPSILON * (
        squared_norms(points) + np.maximum(first_norms, second_norms)
    )
