"""Queries that apply logged models to the stored features."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from readerbase.jobs import history, segment
from readerbase.modeling import agreement, clustering, personas
from readerbase.modeling.runs import NO_RUN, Run, get_approved_runs
from readerbase.modeling.scaling import filter_eligible
from readerbase.modeling.scoring import Scorer
from readerbase.operators.activation import cold_start_personas
from readerbase.operators.timelines import persona_spells
from readerbase.plans.trial import create_trial_warehouse, create_seeded_warehouse
from readerbase.sources.feeds import Feeds
from readerbase.sources.store_schema import MODEL_RUNS, PRIOR_STORE, SCORE_COLUMNS

# Number of latest approved runs used for stability comparisons and ensembling.
ENSEMBLE_SIZE = 3
# First and last of the twelve monthly cutoff dates ending at the default as-of date.
HISTORY_MONTH_RANGE = (date(2025, 7, 1), date(2026, 6, 1))


def load_latest_model(feeds: Feeds) -> tuple[Scorer, DataFrame]:
    """Return a scorer for the latest approved run and the readers to score (empty if no run)."""
    runs = get_approved_runs(feeds.raw(MODEL_RUNS), 1)
    store = feeds.raw(PRIOR_STORE)
    if not runs:
        return Scorer(feeds.spark, NO_RUN), store.limit(0)
    return Scorer(feeds.spark, runs[0]), store


def centroid_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reader's distance to every centroid of the latest approved model."""
    scorer, readers = load_latest_model(Feeds(spark, data_dir))
    return scorer.centroid_distances(readers)


def soft_persona_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each eligible reader's soft persona memberships under the latest approved model."""
    scorer, readers = load_latest_model(Feeds(spark, data_dir))
    return scorer.soft_persona_scores(readers)


def propensity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reader's propensity to subscribe, churn and buy with the latest approved model."""
    scorer, readers = load_latest_model(Feeds(spark, data_dir))
    return scorer.propensity_scores(readers)


def cold_start_persona(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a rule-based label to each reader with too few sessions to cluster."""
    return cold_start_personas(Feeds(spark, data_dir).raw(PRIOR_STORE))


def name_personas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a persona label to every centroid in the run log."""
    return personas.label_logged_centroids(Feeds(spark, data_dir).raw(MODEL_RUNS))


def refine_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the latest approved model's centroids on current readers, preserving cluster IDs."""
    feeds = Feeds(spark, data_dir)
    [run] = get_approved_runs(feeds.raw(MODEL_RUNS), 1) or [NO_RUN]
    return clustering.refine_centroids(
        filter_eligible(feeds.raw(PRIOR_STORE)), run.scaler, run.centroids
    )


def cluster_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure cluster assignment agreement across the three latest approved models."""
    feeds = Feeds(spark, data_dir)
    return agreement.run_stability(
        filter_eligible(feeds.raw(PRIOR_STORE)), _get_ensemble_runs(feeds)
    )


def cluster_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign eligible readers to clusters by majority vote of the three latest approved models."""
    feeds = Feeds(spark, data_dir)
    return agreement.consensus_clusters(
        filter_eligible(feeds.raw(PRIOR_STORE)), _get_ensemble_runs(feeds)
    )


def rescore_from_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reader's persona and scores after rolling back to the previous approved run."""
    feeds = Feeds(spark, data_dir)
    [run] = get_approved_runs(feeds.raw(MODEL_RUNS), 2)[1:] or [NO_RUN]
    if run is NO_RUN:
        rescored_df = Scorer(spark, run).model_columns(feeds.raw(PRIOR_STORE).limit(0))
    else:
        rescored_df = segment.rescore_from_run(
            create_trial_warehouse(feeds), run.run_id
        )
    columns = (
        "is_cold_start",
        "persona_label",
        "cluster_id",
        "algorithm_used",
        "cluster_score",
    )
    return rescored_df.selectExpr(
        "user_id", f"{run.run_id}L AS run_id", *columns, *SCORE_COLUMNS
    )


def backfill_persona_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a year of persona history using each month's point-in-time data and model."""
    feeds = Feeds(spark, data_dir)
    warehouse = create_seeded_warehouse(feeds, {MODEL_RUNS: MODEL_RUNS})
    return persona_spells(
        history.backfill_snapshots(feeds, warehouse, *HISTORY_MONTH_RANGE)
    )


def export_persona_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a serving cache entry, with a key and TTL, for each labelled reader."""
    return segment.export_persona_cache(create_trial_warehouse(Feeds(spark, data_dir)))


def _get_ensemble_runs(feeds: Feeds) -> list[Run]:
    runs = get_approved_runs(feeds.raw(MODEL_RUNS), ENSEMBLE_SIZE)
    return runs if len(runs) == ENSEMBLE_SIZE else []
