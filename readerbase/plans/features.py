"""Queries that compute reader features from the raw feeds."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from readerbase.functions import first_match, literal
from readerbase.jobs.features import apply_web_delivery, store_features
from readerbase.jobs.web_profiles import CHANGE_LOG
from readerbase.operators import feature_store, features, sessions
from readerbase.plans.trial import create_trial_warehouse
from readerbase.settings import DEFAULTS
from readerbase.sources.feeds import Feeds
from readerbase.sources.schemas import (
    AFFILIATE_CLICKS,
    DEMOGRAPHICS,
    NEWSLETTER,
    SOCIAL_EVENTS,
    SUBSCRIPTIONS,
    WEB_EVENTS,
)
from readerbase.sources.warehouse import Warehouse

# Start times (Mondays) of the weekly deliveries. All earlier history forms the initial delivery.
DELIVERY_STARTS = tuple(
    DEFAULTS.run_time - timedelta(weeks=weeks_ago) for weeks_ago in (4, 3, 2, 1, 0)
)


def build_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 64-column feature row for every account, without identity stitching."""
    feeds = Feeds(spark, data_dir)
    input_columns = feature_store.FEATURE_INPUTS
    sources = {
        table: feeds.current(table, *columns)
        for table, columns in input_columns.items()
    }
    return feature_store.build_feature_store(sources)


def upsert_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert this week's features into last week's store, preserving its model columns."""
    warehouse = create_trial_warehouse(Feeds(spark, data_dir))
    return store_features(warehouse, build_feature_store(spark, data_dir))


def web_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reader's session, depth, engagement, bounce, device and last-visit features."""
    return features.web_features(
        Feeds(spark, data_dir).current(WEB_EVENTS, *features.WEB_INPUTS)
    )


def update_web_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update stitched web features per weekly delivery and return the change log."""
    events_df = Feeds(spark, data_dir).raw(WEB_EVENTS)
    warehouse = Warehouse.scratch(spark)
    delivery_cases = [
        (f"created_at < {literal(cutoff)}", index)
        for index, cutoff in enumerate(DELIVERY_STARTS)
    ]
    for delivery_id in range(len(delivery_cases) + 1):
        batch_df = events_df.filter(
            f"{first_match(delivery_cases, len(delivery_cases))} = {delivery_id}"
        )
        apply_web_delivery(warehouse, batch_df, delivery_id, is_slice=delivery_id > 0)
    return warehouse.read(CHANGE_LOG)


def content_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each reader's activity in each of the eight content sections."""
    events_df = Feeds(spark, data_dir).current(WEB_EVENTS, *features.AFFINITY_INPUTS)
    return features.content_affinity(events_df)


def session_bounces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's time span, engagement and bounce flag (a single short hit)."""
    events_df = Feeds(spark, data_dir).current(WEB_EVENTS, *sessions.SESSION_INPUTS)
    return sessions.session_bounces(events_df)


def subscription_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subscriber's status, price, tenure and days to renewal."""
    subscriptions_df = Feeds(spark, data_dir).current(
        SUBSCRIPTIONS, *features.SUBSCRIPTION_INPUTS
    )
    return features.subscription_features(subscriptions_df)


def latest_active_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's most recently started active subscription."""
    columns = (*features.SUBSCRIPTION_INPUTS, "plan_id", "started_at")
    subscriptions_df = Feeds(spark, data_dir).current(SUBSCRIPTIONS, *columns)
    return features.latest_active_subscription(subscriptions_df)


def newsletter_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reader's email engagement and newsletter subscription features."""
    return features.newsletter_features(Feeds(spark, data_dir).current(NEWSLETTER))


def social_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reader's comment, like and share counts, and their weighted sum."""
    events_df = Feeds(spark, data_dir).current(SOCIAL_EVENTS, *features.SOCIAL_INPUTS)
    return features.social_features(events_df)


def commerce_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reader's affiliate clicks, sales, revenue and conversion rate."""
    clicks_df = Feeds(spark, data_dir).current(
        AFFILIATE_CLICKS, *features.COMMERCE_INPUTS
    )
    return features.commerce_features(clicks_df)


def demographic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age, income and has-children features for readers with a high-confidence match."""
    return features.demographic_features(Feeds(spark, data_dir).current(DEMOGRAPHICS))
