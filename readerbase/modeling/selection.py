"""Model selection: evaluate candidates by silhouette, interpretability and stability."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations, islice
from statistics import fmean

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from readerbase.functions import double
from readerbase.modeling.agreement import adjusted_rand
from readerbase.modeling.clustering import fit_restarts, build_restart_summaries
from readerbase.modeling.kmeans import FitResult
from readerbase.modeling.matrix import Arrays, Block, DistributedMatrix, feature_matrix
from readerbase.modeling.personas import describe_centroids
from readerbase.modeling.scaling import fit_scaler
from readerbase.modeling.silhouette import draw_sample, mean_silhouettes, scale_sample
from readerbase.operators.frames import from_records, project
from readerbase.settings import DEFAULTS, ClusteringSettings, PersonaSettings, Settings

CANDIDATE_SCHEMA = (
    "algorithm string, k int, silhouette double, interpretability double, stability double,"
    " min_share double"
)


def evaluate_candidates(
    readers: DataFrame,
    candidates: Mapping[str, Sequence[int]],
    settings: Settings = DEFAULTS,
) -> Iterator[DataFrame]:
    """Fit and evaluate the listed cluster counts, yielding one metrics DataFrame per algorithm.

    Counts above the number of distinct feature vectors are skipped. The matrix, its summaries and
    the silhouette sample are built once and shared by all candidates.
    """
    spark = readers.sparkSession
    scaler = fit_scaler(readers)
    with feature_matrix(readers, scaler) as matrix:
        summaries = build_restart_summaries(matrix, settings.clustering)
        if not summaries:
            return
        user_count = int(summaries[0].totals.users.sum())
        max_k = len(summaries[0].anchors)
        sample = scale_sample(
            draw_sample(readers, user_count, settings.clustering), scaler
        )

        for algorithm, cluster_counts in candidates.items():
            valid_ks = [k for k in cluster_counts if k <= max_k]
            if not valid_ks:
                continue
            fits_by_k = fit_restarts(
                matrix, summaries, algorithm, valid_ks, settings.clustering
            )
            restarts = list(fits_by_k.values())
            best_fits = [fits[0] for fits in restarts]
            labelings = [fit.model.assign(sample) for fit in best_fits]
            silhouettes = mean_silhouettes(spark, sample, labelings)
            metrics = {
                "algorithm": [algorithm] * len(valid_ks),
                "k": valid_ks,
                "silhouette": [silhouette or 0.0 for silhouette in silhouettes],
                "interpretability": _interpretability_scores(
                    spark, best_fits, valid_ks, settings.personas
                ),
                "stability": _stability_scores(matrix, restarts),
                "min_share": [
                    min(filter(None, fit.totals.users)) / user_count
                    for fit in best_fits
                ],
            }
            records = [dict(zip(metrics, values)) for values in zip(*metrics.values())]
            yield from_records(spark, records, CANDIDATE_SCHEMA)


def rank_candidates(
    metrics: DataFrame, settings: ClusteringSettings = DEFAULTS.clustering
) -> DataFrame:
    """Rank candidates by the weighted ``composite`` score. Those below the minimum stability or
    cluster share are not ``acceptable`` and rank last; ties go to fewer clusters."""
    weights = vars(settings.selection_weights)
    scored_df = project(
        metrics,
        "*",
        composite=" + ".join(
            f"{double(weight)} * {metric}" for metric, weight in weights.items()
        ),
        acceptable=f"stability >= {double(settings.min_stability)}"
        f" AND min_share >= {double(settings.min_cluster_share)}",
    )
    rank_order = "ORDER BY acceptable DESC, composite DESC, k, algorithm"
    ranked_df = project(scored_df, "*", rank=f"row_number() OVER ({rank_order})")
    return project(ranked_df, "*", selected="rank = 1")


def _interpretability_scores(
    spark: SparkSession,
    fits: Sequence[FitResult],
    counts: Sequence[int],
    personas: PersonaSettings,
) -> list[float]:
    """Return each fit's distinct non-default persona count as a fraction of the most possible."""
    means = [fit.totals.means[fit.totals.users > 0] for fit in fits]
    descriptions = iter(describe_centroids(spark, np.vstack(means), personas))
    scores = []
    for k, centroids in zip(counts, means):
        labels = {
            cluster.persona_label for cluster in islice(descriptions, len(centroids))
        }
        scores.append(
            len(labels - {personas.default_label}) / min(k, len(personas.naming_rules))
        )
    return scores


def _stability_scores(
    matrix: DistributedMatrix, restarts: Sequence[Sequence[FitResult]]
) -> list[float]:
    """Return each candidate's mean adjusted Rand index between restart pairs, over all readers."""
    models = [[fit.model for fit in fits] for fits in restarts]

    def build_contingency_tables(block: Block) -> Arrays:
        contingency_tables = []
        for restart_models in models:
            k = max(model.clusters for model in restart_models)
            labelings = [model.assign(block.points) for model in restart_models]
            cell_indices = [a * k + b for a, b in combinations(labelings, 2)]
            counts = [
                np.bincount(indices, block.users, k * k) for indices in cell_indices
            ]
            contingency_tables.append(np.reshape(counts, (-1, k, k)))
        return contingency_tables

    return [
        fmean([*map(adjusted_rand, tables)] or [1.0])
        for tables in matrix.fold(build_contingency_tables)
    ]
