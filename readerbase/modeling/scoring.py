"""Batch scoring of the feature store: centroid distances, personas and propensity scores.

A reader's results depend only on their own row and the model, so scoring needs no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession

from readerbase.functions import double, first_match, literal
from readerbase.modeling.geometry import distances, map_feature_vectors
from readerbase.modeling.personas import describe_centroids
from readerbase.modeling.runs import Run
from readerbase.modeling.scaling import filter_eligible
from readerbase.operators.activation import cold_start_label
from readerbase.operators.frames import assign, project
from readerbase.settings import DEFAULTS, PropensityWeights, Settings
from readerbase.sources.store_schema import SCORE_TYPE

_NEAREST_CLUSTER_EXPR = "int(array_position(distances, array_min(distances)) - 1)"


class Scorer:
    """Scores rows of the feature store with one run's scaler and centroids."""

    def __init__(
        self, spark: SparkSession, run: Run, settings: Settings = DEFAULTS
    ) -> None:
        self._spark = spark
        self._run = run
        self._settings = settings

    @cached_property
    def clusters(self) -> list[Row]:
        """Each cluster's ``persona_label`` and ``top_features``."""
        return describe_centroids(
            self._spark, self._run.centroids, self._settings.personas
        )

    def centroid_distances(self, store: DataFrame) -> DataFrame:
        """Return the Euclidean distance per reader and centroid, with one nearest per reader."""
        distances_df = project(
            self._measured(store), "user_id", "distances", nearest=_NEAREST_CLUSTER_EXPR
        )
        pairs_df = distances_df.selectExpr(
            "*", "posexplode(distances) AS (cluster_id, distance)"
        )
        output_columns = ("user_id", "cluster_id", "distance")
        return project(pairs_df, *output_columns, is_nearest="cluster_id = nearest")

    def personas(self, store: DataFrame) -> DataFrame:
        """Return the nearest centroid's persona for each reader eligible for clustering."""
        distances_df = self._measured(filter_eligible(store, self._settings.clustering))
        assigned_df = project(distances_df, "user_id", cluster_id=_NEAREST_CLUSTER_EXPR)
        return project(assigned_df, "user_id", persona_label=self._persona_of_cluster())

    def soft_persona_scores(self, store: DataFrame) -> DataFrame:
        """Return one score per eligible reader and persona; each reader's scores sum to 1."""
        distances_df = self._measured(filter_eligible(store, self._settings.clustering))
        scores_expr = f"explode({self._soft_scores()}) AS (persona_label, score)"
        return _with_centroid_weights(distances_df).selectExpr("user_id", scores_expr)

    def propensity_scores(self, store: DataFrame) -> DataFrame:
        """Return every reader's unrounded subscription, churn and purchase propensity scores."""
        return project(self._measured(store), "user_id", **self._propensities())

    def model_columns(
        self,
        store: DataFrame,
        cluster_id: Column | None = None,
        beside: Sequence[str] = (),
    ) -> DataFrame:
        """Return ``user_id``, ``is_cold_start`` and the store's ten model columns for every reader.

        ``cluster_id`` overrides the default nearest-centroid assignment. Readers with too few
        sessions get a null cluster and a cold-start label, but still get propensity scores.
        ``beside`` lists additional store columns to pass through.
        """
        df = self._measured(store)
        if cluster_id is None:
            df = assign(df, placed_in=_NEAREST_CLUSTER_EXPR)
        else:
            df = df.withColumn("placed_in", cluster_id)
        is_cold_start = f"total_sessions < {self._settings.clustering.min_sessions}"
        df = assign(
            df,
            is_cold_start=is_cold_start,
            cluster_id=f"smallint(if({is_cold_start}, NULL, placed_in))",
        )

        fallback_label = cold_start_label(self._settings.personas)
        scores = {
            name: f"CAST({score} AS {SCORE_TYPE})"
            for name, score in self._propensities().items()
        }
        top_features = [json.dumps(cluster.top_features) for cluster in self.clusters]
        return project(
            _with_centroid_weights(df),
            "user_id",
            *beside,
            "is_cold_start",
            persona_label=f"if(is_cold_start, {fallback_label}, {self._persona_of_cluster()})",
            cluster_id="cluster_id",
            algorithm_used=literal(self._run.algorithm),
            cluster_score=f"CAST({literal(self._run.silhouette)} AS {SCORE_TYPE})",
            last_updated=literal(self._settings.run_time),
            **scores,
            soft_persona_scores=f"if(is_cold_start, NULL, to_json({self._soft_scores()}))",
            cluster_top_features=_cluster_lookup_expr(top_features),
        )

    def _measured(self, store: DataFrame) -> DataFrame:
        scaler = self._run.scaler
        centroids = self._run.centroids
        distances_col = map_feature_vectors(
            lambda vectors: distances(scaler.scale(vectors), centroids)
        )
        return store.withColumn("distances", distances_col)

    def _persona_of_cluster(self) -> str:
        return _cluster_lookup_expr(
            [cluster.persona_label for cluster in self.clusters]
        )

    def _clusters_named(self, label: str) -> list[int]:
        return [
            i
            for i, cluster in enumerate(self.clusters)
            if cluster.persona_label == label
        ]

    def _soft_scores(self) -> str:
        """Return a SQL expression mapping each persona to its centroids' share of the weight.

        Requires the columns added by ``_with_centroid_weights``.
        """
        entries = []
        for label in sorted({cluster.persona_label for cluster in self.clusters}):
            weight = " + ".join(f"weights[{i}]" for i in self._clusters_named(label))
            entries.append(f"{literal(label)}, ({weight}) / total_weight")
        return f"CAST(map({', '.join(entries)}) AS map<string, double>)"

    def _propensities(self) -> dict[str, str]:
        weight_sets = self._settings.personas.propensities
        return {name: self.propensity(weights) for name, weights in weight_sets.items()}

    def propensity(self, weights: PropensityWeights) -> str:
        """Return a SQL expression for the sigmoid of the weighted z-scores and proximities.

        Proximity is 1 / (1 + distance to the persona's nearest centroid), or 0 if it has none.
        """
        z_score = self._run.scaler.z_score
        terms = [
            f"{double(weight)} * {z_score(name)}"
            for name, weight in weights.features.items()
        ]
        for label, weight in weights.near.items():
            if persona_distances := ", ".join(
                f"distances[{i}]" for i in self._clusters_named(label)
            ):
                terms.append(
                    f"{double(weight)} / (1 + array_min(array({persona_distances})))"
                )
        return f"1 / (1 + exp(-({' + '.join(terms) or '0'})))"


def _with_centroid_weights(distances_df: DataFrame) -> DataFrame:
    """Add exp(-distance) weights, relative to the nearest centroid to avoid outlier underflow."""
    min_distance_df = project(distances_df, "*", closest="array_min(distances)")
    weighted_df = project(
        min_distance_df, "*", weights="transform(distances, d -> exp(closest - d))"
    )
    return project(
        weighted_df, "*", total_weight="aggregate(weights, 0D, (total, w) -> total + w)"
    )


def _cluster_lookup_expr(values: list[str]) -> str:
    cases = [
        (f"cluster_id = {cluster_id}", value) for cluster_id, value in enumerate(values)
    ]
    return f"string({first_match(cases)})"
