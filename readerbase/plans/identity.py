"""Identity resolution queries that link devices and source records to accounts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from readerbase.functions import literal
from readerbase.jobs.identity import (
    read_timelines,
    rebuild_bridge,
    update_bridge,
    write_stitched_events,
)
from readerbase.jobs.refresh import append_new_events
from readerbase.operators import components, features, identity
from readerbase.operators.frames import union_all
from readerbase.plans.trial import split_at_previous_run
from readerbase.sources.feeds import Feeds
from readerbase.sources.schemas import (
    DEMOGRAPHICS,
    NEWSLETTER,
    PUSH_SUBSCRIBERS,
    USER_ACCOUNTS,
    USER_REQUESTS,
    WEB_EVENTS,
)
from readerbase.sources.scratch import materialize
from readerbase.sources.warehouse import Warehouse

TIMELINE_DATE_RANGE = (date(2026, 5, 1), date(2026, 5, 31))


def identity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all account-device pairs, identifying shared devices and multi-device readers."""
    return identity.identity_pairs(Feeds(spark, data_dir).raw(WEB_EVENTS))


def identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components by shared device (households, public terminals)."""
    return components.identity_components(Feeds(spark, data_dir).raw(WEB_EVENTS))


def build_identity_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the device-to-owner bridge table from the full event history."""
    return rebuild_bridge(
        Warehouse.scratch(spark), Feeds(spark, data_dir).raw(WEB_EVENTS)
    )


def update_identity_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update last week's bridge using only this week's events."""
    warehouse = Warehouse.scratch(spark)
    history_df, batch_df = split_at_previous_run(Feeds(spark, data_dir).raw(WEB_EVENTS))
    rebuild_bridge(warehouse, history_df)
    return update_bridge(warehouse, batch_df).drop("bridge_id")


def stitch_web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events, with signed-out events attributed to the device owner."""
    warehouse = Warehouse.scratch(spark)
    events_df = Feeds(spark, data_dir).raw(WEB_EVENTS)
    rebuild_bridge(warehouse, events_df)
    output_columns = (
        "user_id",
        "user_pseudo_id",
        "event_date",
        "event_timestamp",
        "session_id",
    )
    return write_stitched_events(warehouse, events_df).selectExpr(
        "event_id", *output_columns, "resolution"
    )


def stitched_web_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reader's web features after stitching, and the activity stitching recovered."""
    return features.stitching_gains(
        _stitched_events(Feeds(spark, data_dir), features.WEB_INPUTS)
    )


def identity_resolution_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the account match rate of each stitchable source, before and after stitching."""
    feeds = Feeds(spark, data_dir)
    accounts_df = feeds.current(USER_ACCOUNTS, "email")
    subscribers_df = feeds.current(PUSH_SUBSCRIBERS, "user_id", "external_id")
    stitched_by_table = {
        WEB_EVENTS: _stitched_events(feeds, ["user_id"]),
        NEWSLETTER: identity.stitch_newsletter(feeds.current(NEWSLETTER), accounts_df),
        DEMOGRAPHICS: identity.stitch_demographics(
            feeds.current(DEMOGRAPHICS), accounts_df
        ),
        PUSH_SUBSCRIBERS: identity.stitch_push(subscribers_df, accounts_df),
    }
    return union_all(
        identity.resolution_rate(df).selectExpr(
            f"{literal(table.name)} AS table_name", "*"
        )
        for table, df in stitched_by_table.items()
    )


def reader_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the May web event timeline, including signed-out visits, for readers in lookups."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    with warehouse.atomic():
        append_new_events(warehouse, WEB_EVENTS, feeds.raw(WEB_EVENTS))
        rebuild_bridge(warehouse, feeds.raw(WEB_EVENTS))
    lookups_df = feeds.raw(USER_REQUESTS).filter("request_type = 'lookup'")
    readers_df = lookups_df.selectExpr("explode(user_ids) AS user_id")
    return read_timelines(warehouse, readers_df, *TIMELINE_DATE_RANGE)


def _stitched_events(feeds: Feeds, columns: Sequence[str]) -> DataFrame:
    """Return distinct stitched events with ``resolution`` and ``columns`` (must include user_id)."""
    events_df = feeds.raw(WEB_EVENTS)
    bridge_df = materialize(
        identity.build_bridge(events_df).selectExpr("user_pseudo_id", "user_id")
    )
    selected_df = events_df.selectExpr(WEB_EVENTS.key, "user_pseudo_id", *columns)
    return (
        identity.stitch_events(selected_df, bridge_df).drop("user_pseudo_id").distinct()
    )
