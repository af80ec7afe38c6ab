"""Queries that backfill a streaming job from a stored feed and return the table it maintains."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from readerbase.jobs.identity import rebuild_bridge
from readerbase.jobs.screening import validate_and_replace
from readerbase.operators import upsell
from readerbase.operators.frames import union_all
from readerbase.sources.feeds import Feeds
from readerbase.sources.schemas import (
    AFFILIATE_CLICKS,
    DAILY_FEEDS,
    SUBSCRIPTIONS,
    USER_ACCOUNTS,
    WEB_EVENTS,
    Table,
)
from readerbase.sources.scratch import new_scratch_path
from readerbase.sources.store_schema import PRIOR_STORE
from readerbase.sources.warehouse import Warehouse
from readerbase.streaming import jobs, offers, validated, visits
from readerbase.streaming.file_stream import BackfillStream, FileStream


def stream_ingest_web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the web feed into the events table, storing each event exactly once."""
    return _run_backfill(spark, data_dir, WEB_EVENTS, jobs.ingest_events)


def stream_identity_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the identity bridge from the web event stream."""
    return _run_backfill(spark, data_dir, WEB_EVENTS, jobs.maintain_bridge).drop(
        "bridge_id"
    )


def stream_session_bounces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the web event stream into visits (30-minute inactivity gap) and flag bounces."""
    return _run_backfill(spark, data_dir, WEB_EVENTS, visits.maintain_visits)


def stream_commerce_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reader's commerce features from the affiliate click stream."""
    return _run_backfill(
        spark, data_dir, AFFILIATE_CLICKS, jobs.maintain_commerce_features
    )


def stream_subscription_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reader's subscription features from the billing change stream."""
    return _run_backfill(
        spark, data_dir, SUBSCRIPTIONS, jobs.maintain_subscription_features
    )


def stream_validated_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the five daily feeds through validation and return each distinct row's status."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    validate_and_replace(warehouse, USER_ACCOUNTS, feeds.raw(USER_ACCOUNTS))
    for table in DAILY_FEEDS:
        stream = BackfillStream(
            warehouse, new_scratch_path(spark, "landing"), feed=feeds.raw(table)
        )
        validated.ingest_validated(stream, table)
    return union_all(
        validated.get_row_statuses(warehouse, table) for table in DAILY_FEEDS
    )


def stream_upsell_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigger at most one offer per week for each non-paying prospect who hits the paywall."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    rebuild_bridge(warehouse, feeds.raw(WEB_EVENTS))
    accounts = feeds.current(USER_ACCOUNTS, "user_id")
    prospects = upsell.select_prospects(
        feeds.raw(PRIOR_STORE), accounts, feeds.raw(SUBSCRIPTIONS)
    )
    stream = BackfillStream(
        warehouse, new_scratch_path(spark, "landing"), feed=feeds.raw(WEB_EVENTS)
    )
    return offers.trigger_offers(stream, prospects)


def _run_backfill(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    job: Callable[[FileStream], DataFrame],
) -> DataFrame:
    feed = Feeds(spark, data_dir).raw(table)
    return job(
        BackfillStream(
            Warehouse.scratch(spark), new_scratch_path(spark, "landing"), feed=feed
        )
    )
