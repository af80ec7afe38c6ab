"""Standardization of stored features into the 46 z-scores used as model input."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from readerbase.functions import double
from readerbase.operators.frames import aggregate, from_records, project
from readerbase.settings import DEFAULTS, ClusteringSettings
from readerbase.sources.store_schema import MODEL_FEATURES

# Heavy-tailed counts, log-transformed as ln(1 + value) before scaling.
LOG_FEATURES = (
    "total_sessions",
    "total_pageviews",
    "total_affiliate_clicks",
    "total_comments",
)
DIMENSIONS = len(MODEL_FEATURES)


def feature_value(name: str) -> str:
    """Return a SQL expression for a stored feature's unscaled value. Null and false map to 0."""
    value = f"coalesce(double({name}), 0D)"
    return f"log1p({value})" if name in LOG_FEATURES else value


FEATURE_VECTOR_EXPR = f"array({', '.join(map(feature_value, MODEL_FEATURES))})"


def filter_eligible(
    store: DataFrame, settings: ClusteringSettings = DEFAULTS.clustering
) -> DataFrame:
    """Return the readers with enough sessions to be clustered."""
    return store.filter(f"total_sessions >= {settings.min_sessions}")


@dataclass(frozen=True, eq=False)
class Scaler:
    """Per-feature mean and population standard deviation. A ``std`` of 0 gives z-scores of 0."""

    mean: np.ndarray
    std: np.ndarray

    def z_score(self, name: str) -> str:
        """Return a SQL expression for a stored feature's z-score."""
        index = MODEL_FEATURES.index(name)
        mean, std = self.mean[index], self.std[index]
        return (
            f"(({feature_value(name)} - {double(mean)}) / {double(std)})"
            if std
            else "0D"
        )

    def scale(self, vectors: np.ndarray) -> np.ndarray:
        """Convert unscaled feature vectors, one per row, to z-scores."""
        centred = vectors - self.mean
        return np.divide(
            centred, self.std, out=np.zeros_like(centred), where=self.std > 0
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return ``mean`` and ``std`` as a single row, using the run log's column names."""
        record = {"scaler_mean": self.mean.tolist(), "scaler_std": self.std.tolist()}
        return from_records(
            spark, [record], "scaler_mean array<double>, scaler_std array<double>"
        )


def fit_scaler(readers: DataFrame) -> Scaler:
    """Fit a scaler to the given feature store rows in a single scan."""
    values_df = readers.selectExpr(
        f"posexplode({FEATURE_VECTOR_EXPR}) AS (position, value)"
    )
    # Merging partial moments can give a constant feature a tiny nonzero standard deviation, so
    # detect constants by comparing min and max.
    std_expr = "if(min(value) = max(value), 0D, stddev_pop(value))"
    scaler = Scaler(np.zeros(DIMENSIONS), np.zeros(DIMENSIONS))
    for feature in aggregate(
        values_df, "position", mean="avg(value)", std=std_expr
    ).collect():
        scaler.mean[feature.position], scaler.std[feature.position] = (
            feature.mean,
            feature.std,
        )
    return scaler


def standardize(readers: DataFrame, scaler: Scaler) -> DataFrame:
    """Return ``user_id`` and one z-score column per model feature."""
    return project(
        readers, "user_id", **{name: scaler.z_score(name) for name in MODEL_FEATURES}
    )
