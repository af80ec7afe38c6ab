"""Queries that fit and evaluate clustering models, including the end-to-end weekly run."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from readerbase.jobs import segment, select
from readerbase.jobs.features import COMPUTED_FEATURES
from readerbase.jobs.weekly import WeeklyRun
from readerbase.modeling import clustering, personas, scaling, silhouette
from readerbase.plans.trial import (
    PREVIOUS_RUN_TIME,
    WeeklyDelivery,
    create_trial_warehouse,
)
from readerbase.settings import DEFAULTS
from readerbase.sources.feeds import Feeds
from readerbase.sources.store_schema import PRIOR_STORE, SCORE_COLUMNS
from readerbase.sources.warehouse import Warehouse

# One feature from each feature group, returned alongside the weekly run's model output.
HEADLINE_FEATURES = (
    "total_sessions",
    "total_pageviews",
    "days_since_last_visit",
    "has_subscription",
    "newsletter_count",
    "social_engagement_score",
    "total_revenue_generated",
    "age_score",
)
# Features affected by late-arriving events, late record versions or a change of device owner.
INCREMENT_FEATURES = (
    "total_sessions",
    "total_pageviews",
    "active_days",
    "bounce_rate",
    "days_since_last_visit",
    "ratio_sports",
    "has_subscription",
    "days_until_renewal",
    "newsletter_count",
    "social_engagement_score",
    "total_revenue_generated",
    "unique_advertisers_clicked",
    "age_score",
)
_OUTPUT_COLUMNS = (
    "is_cold_start",
    "persona_label",
    "cluster_id",
    "cluster_score",
    *SCORE_COLUMNS,
)


def weekly_audience_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly pipeline and return one row per loaded account.

    The stages are load, identity stitching, feature build, validation, segmentation, export and
    alerting.
    """
    feeds = Feeds(spark, data_dir)
    results = WeeklyRun(feeds, create_trial_warehouse(feeds)).run()
    return results.selectExpr(
        "user_id", *HEADLINE_FEATURES, *_OUTPUT_COLUMNS, "published"
    )


def incremental_weekly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly pipeline on data received since last week; features match a full reload."""
    warehouse = create_trial_warehouse(Feeds(spark, data_dir))
    settings = replace(DEFAULTS, sources=replace(DEFAULTS.sources, incremental=True))
    previous_feeds, new_feeds = (
        WeeklyDelivery(spark, data_dir, latest=latest) for latest in (False, True)
    )
    previous_run = WeeklyRun(
        previous_feeds, warehouse, replace(settings, as_of=PREVIOUS_RUN_TIME.date())
    )
    previous_run.advance(through="build_features")
    previous_features = warehouse.read(COMPUTED_FEATURES)
    previous_pageviews = previous_features.selectExpr(
        "user_id", "total_pageviews AS previous_pageviews"
    )
    results = (
        WeeklyRun(new_feeds, warehouse, settings)
        .run()
        .join(previous_pageviews, "user_id", "left")
    )
    columns = (*INCREMENT_FEATURES, "previous_pageviews", *_OUTPUT_COLUMNS, "published")
    return results.selectExpr("user_id", *columns)


def evaluate_and_deploy_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cluster count, rank candidate models and segment readers with the best one."""
    results = select.evaluate_and_deploy(create_trial_warehouse(Feeds(spark, data_dir)))
    selection_columns = (
        "discovered_k",
        "algorithm_used",
        "k",
        "composite",
        "acceptable",
    )
    return results.selectExpr(
        "user_id", *selection_columns, *_OUTPUT_COLUMNS, "published"
    )


def segment_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a new model and return each stored reader's persona, scores and publish status."""
    feeds = Feeds(spark, data_dir)
    return segment.segment_audience(
        create_trial_warehouse(feeds), feeds.raw(PRIOR_STORE)
    )


def select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate and rank bisecting k-means and Gaussian mixture models with 5 to 15 clusters."""
    return select.select_model(create_trial_warehouse(Feeds(spark, data_dir)))


def discover_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find density-based clusters of eligible readers and return the logged count and sizes."""
    return select.discover_groups(create_trial_warehouse(Feeds(spark, data_dir)))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each eligible reader's 46 z-scores and save the means and standard deviations."""
    readers = _load_eligible_readers(spark, data_dir)
    scaler = scaling.fit_scaler(readers)
    Warehouse.scratch(spark).replace("scaler", scaler.to_frame(spark))
    return scaling.standardize(readers, scaler)


def cluster_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a k-means model (k=9) and assign each eligible reader to a cluster."""
    readers = _load_eligible_readers(spark, data_dir)
    return clustering.assign_clusters(readers, _fit_and_save(readers, "kmeans"))


def cluster_bisecting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a bisecting k-means model (k=9) and assign each eligible reader to a cluster."""
    readers = _load_eligible_readers(spark, data_dir)
    return clustering.assign_clusters(
        readers, _fit_and_save(readers, "bisecting_kmeans")
    )


def cluster_gmm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a Gaussian mixture model (k=9) and return each eligible reader's memberships."""
    readers = _load_eligible_readers(spark, data_dir)
    model = _fit_and_save(readers, "gmm")
    return clustering.assign_memberships(readers, model, DEFAULTS.clustering.clusters)


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the silhouette score of the stored clusters against the publishing threshold."""
    return silhouette.stored_silhouette(Feeds(spark, data_dir).raw(PRIOR_STORE))


def cluster_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest standardized features of each stored cluster."""
    readers = _load_eligible_readers(spark, data_dir)
    return personas.cluster_top_features(readers, scaling.fit_scaler(readers))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank model features by the share of their variance explained by the stored clusters."""
    return personas.feature_importance(_load_eligible_readers(spark, data_dir))


def _load_eligible_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    return scaling.filter_eligible(Feeds(spark, data_dir).raw(PRIOR_STORE))


def _fit_and_save(readers: DataFrame, algorithm: str) -> clustering.Clustering:
    spark = readers.sparkSession
    model = clustering.fit_clustering(
        readers, replace(DEFAULTS.clustering, algorithm=algorithm)
    )
    Warehouse.scratch(spark).replace(segment.FITTED_MODELS, model.to_frame(spark))
    return model
