"""Streaming jobs that produce the same tables as their batch equivalents, for any file batching.

Rows can arrive months late and must never be dropped, so state cannot be expired by a watermark.
It is stored in the tenant's tables instead, where loads and erasures also apply to it. Each
micro-batch reads stored events only for its own dates and rewrites only affected hash partitions.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from readerbase.jobs import events
from readerbase.jobs.erasures import apply_erasures
from readerbase.jobs.features import apply_web_delivery
from readerbase.jobs.identity import reconcile_bridge
from readerbase.jobs.merges import BatchKeys
from readerbase.jobs.refresh import merge_changes
from readerbase.jobs.web_profiles import PROFILES
from readerbase.operators import features
from readerbase.operators.frames import union_all
from readerbase.operators.joins import KeyFilter
from readerbase.settings import DEFAULTS
from readerbase.sources.layout import DAILY_LAYOUT
from readerbase.sources.schemas import (
    AFFILIATE_CLICKS,
    IDENTITY_BRIDGE,
    SUBSCRIPTIONS,
    WEB_EVENTS,
    Table,
)
from readerbase.streaming.file_stream import FileStream

COMMERCE_FEATURES = "commerce_features"
# Additive totals per reader and advertiser. Also the metadata key for the clicks revision covered.
COMMERCE_TOTALS = "commerce_totals"
SUBSCRIPTION_FEATURES = "subscription_features"


def ingest_events(stream: FileStream, table: Table = WEB_EVENTS) -> DataFrame:
    """Append each incoming event exactly once, without validation, and return the table."""
    warehouse = stream.warehouse

    def process_batch(batch: DataFrame) -> None:
        events.store_landed(
            warehouse, table, events.prepare_new_events(warehouse, table, batch)
        )

    return stream.maintain(table.name, stream.read(table), process_batch)


def maintain_bridge(stream: FileStream) -> DataFrame:
    """Keep the identity bridge current; an earlier sign-in that arrives late changes the owner."""
    warehouse = stream.warehouse

    def process_batch(batch: DataFrame) -> None:
        if warehouse.has(WEB_EVENTS.quarantine):
            batch = events.filter_new_rows(
                warehouse, batch, DAILY_LAYOUT.measure(batch), [WEB_EVENTS.quarantine]
            )
        reconcile_bridge(warehouse, apply_erasures(warehouse, batch, WEB_EVENTS))

    return stream.maintain(IDENTITY_BRIDGE.name, stream.read(WEB_EVENTS), process_batch)


def maintain_web_profiles(stream: FileStream) -> DataFrame:
    """Store new web events and update the identity bridge and identity-stitched web features."""
    process_batch = partial(apply_web_delivery, stream.warehouse)
    return stream.maintain(PROFILES, stream.read(WEB_EVENTS), process_batch)


def maintain_commerce_features(stream: FileStream) -> DataFrame:
    """Store new clicks and incrementally update the affected readers' totals and features.

    Falls back to a full recompute if another job has modified the stored clicks.
    """
    warehouse = stream.warehouse
    clicks = AFFILIATE_CLICKS

    def process_batch(batch: DataFrame) -> None:
        in_sync = warehouse.note(COMMERCE_TOTALS) == warehouse.revision(clicks.name)
        appended = events.store_landed(
            warehouse, clicks, events.prepare_new_events(warehouse, clicks, batch)
        )
        if in_sync:
            delta_df = features.commerce_totals(appended.read())
            user_keys = BatchKeys(warehouse, delta_df.select("user_id"))
            existing_df = user_keys.stored(COMMERCE_TOTALS)
            totals_df = warehouse.stage(
                features.sum_commerce_totals(delta_df.unionByName(existing_df))
            )
            user_keys.rewrite(COMMERCE_TOTALS, totals_df)
            user_keys.rewrite(
                COMMERCE_FEATURES, features.commerce_from_totals(totals_df)
            )
        else:
            recomputed_df = features.commerce_totals(warehouse.read(clicks.name))
            totals_df = warehouse.replace(COMMERCE_TOTALS, recomputed_df)
            warehouse.replace(
                COMMERCE_FEATURES, features.commerce_from_totals(totals_df)
            )
        warehouse.set_note(COMMERCE_TOTALS, warehouse.revision(clicks.name))

    return stream.maintain(COMMERCE_FEATURES, stream.read(clicks), process_batch)


def maintain_subscription_features(
    stream: FileStream, as_of: date = DEFAULTS.as_of
) -> DataFrame:
    """Upsert billing states and recompute features for the affected readers.

    When a subscription is transferred, the previous owner's features are also recomputed, or
    deleted if they have no subscriptions left. Other readers keep their last update's ``as_of``.
    """
    warehouse, table = stream.warehouse, SUBSCRIPTIONS

    def process_batch(batch: DataFrame) -> None:
        keys = BatchKeys(warehouse, batch.select(table.key))
        existing_df = keys.stored(table.name)
        merged_df = warehouse.stage(
            merge_changes(warehouse, existing_df, batch, table).drop("action")
        )
        for name in (table.name, table.landed):
            keys.rewrite(name, merged_df)

        user_id_dfs = [
            df.select("user_id") for df in (merged_df, existing_df) if df is not None
        ]
        affected_users_df = warehouse.stage(union_all(user_id_dfs).distinct())
        subscriptions_df = KeyFilter(affected_users_df).of(warehouse.read(table.name))
        features_df = features.subscription_features(subscriptions_df, as_of)
        BatchKeys(warehouse, affected_users_df).rewrite(
            SUBSCRIPTION_FEATURES, features_df
        )

    return stream.maintain(SUBSCRIPTION_FEATURES, stream.read(table), process_batch)
