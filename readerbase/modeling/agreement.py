"""Pairwise stability metrics and consensus clustering across model runs."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations
from statistics import fmean

import numpy as np
from pyspark.sql import DataFrame

from readerbase.functions import literals
from readerbase.modeling.geometry import nearest_centroid, map_feature_vectors
from readerbase.modeling.runs import Run
from readerbase.operators.frames import aggregate, from_records, project
from readerbase.settings import DEFAULTS


def adjusted_rand(overlap: np.ndarray) -> float:
    """Return a contingency table's adjusted Rand index (Hubert and Arabie, 1985); 1 if undefined."""

    def count_pairs(counts: np.ndarray) -> int:
        return sum(math.comb(int(count), 2) for count in counts.flat)

    row_pairs = count_pairs(overlap.sum(axis=1))
    column_pairs = count_pairs(overlap.sum(axis=0))
    expected_index = Fraction(
        row_pairs * column_pairs, max(count_pairs(overlap.sum()), 1)
    )
    denominator = Fraction(row_pairs + column_pairs, 2) - expected_index
    return (
        float((count_pairs(overlap) - expected_index) / denominator)
        if denominator
        else 1.0
    )


def run_stability(
    readers: DataFrame,
    runs: Sequence[Run],
    min_stability: float = DEFAULTS.clustering.min_stability,
) -> DataFrame:
    """Return the adjusted Rand index for each pair of runs, and their mean as ``stability``."""
    runs = sorted(runs, key=lambda run: run.run_id)
    tables = (
        _contingency_tables(_assign_clusters_per_run(readers, runs), runs)
        if runs
        else {}
    )
    ari_by_pair = {pair: adjusted_rand(table) for pair, table in tables.items()}
    records = [
        {
            "run_a": runs[a].run_id,
            "run_b": runs[b].run_id,
            "adjusted_rand": ari,
            "stability": fmean(ari_by_pair.values()),
            "stable": fmean(ari_by_pair.values()) >= min_stability,
        }
        for (a, b), ari in ari_by_pair.items()
    ]
    schema = "run_a bigint, run_b bigint, adjusted_rand double, stability double, stable boolean"
    return from_records(readers.sparkSession, records, schema)


def consensus_clusters(readers: DataFrame, runs: Sequence[Run]) -> DataFrame:
    """Return each reader's majority-vote cluster and vote count, using the first run's cluster ids.

    Each cluster of the other runs is mapped to the first run's cluster with which it shares the
    most readers. All ties are broken by the smaller id.
    """
    if not runs:
        return from_records(
            readers.sparkSession, [], "user_id string, cluster_id int, votes int"
        )
    assignments_df = _assign_clusters_per_run(readers, runs)
    tables = _contingency_tables(assignments_df, runs)
    vote_exprs = ["clusters[0]"] + [
        f"array({literals(tables[0, run_idx].argmax(axis=0).tolist())})[clusters[{run_idx}]]"
        for run_idx in range(1, len(runs))
    ]
    count_expr = "size(filter(ballots, other -> other = choice))"
    winner_expr = f"array_max(transform(ballots, choice -> struct({count_expr} AS votes, -choice AS low)))"
    votes_df = project(
        assignments_df, "user_id", ballots=f"array({', '.join(vote_exprs)})"
    )
    consensus_df = project(votes_df, "user_id", winner=winner_expr)
    return project(
        consensus_df, "user_id", cluster_id="-winner.low", votes="winner.votes"
    )


def _assign_clusters_per_run(readers: DataFrame, runs: Sequence[Run]) -> DataFrame:
    """Return each reader's nearest centroid per run as ``clusters``, using each run's own scaler."""

    def predict(vectors: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [nearest_centroid(run.scaler.scale(vectors), run.centroids) for run in runs]
        )

    return readers.select(
        "user_id", map_feature_vectors(predict).cast("array<int>").alias("clusters")
    )


def _contingency_tables(
    assignments_df: DataFrame, runs: Sequence[Run]
) -> dict[tuple[int, int], np.ndarray]:
    """Build a contingency table for each pair of runs, collecting one row per cluster combination."""
    tables = {
        (a, b): np.zeros((len(runs[a].centroids), len(runs[b].centroids)), int)
        for a, b in combinations(range(len(runs)), 2)
    }
    for cluster_ids, user_count in aggregate(
        assignments_df, "clusters", users="count(*)"
    ).collect():
        for (a, b), table in tables.items():
            table[cluster_ids[a], cluster_ids[b]] += user_count
    return tables
