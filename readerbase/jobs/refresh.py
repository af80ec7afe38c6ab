"""Refresh source tables without validation, adding the derived columns that the feeds lack.

Change feeds are merged into the partitions that hold their keys, snapshots replace their table, and
event feeds are appended from a high-water mark. Replaying a batch is idempotent. Unlike in
``load.load_increment``, new rows are not validated, but previously quarantined or erased rows
remain excluded.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from operator import call

from pyspark.sql import DataFrame

from readerbase.functions import literal
from readerbase.jobs import events
from readerbase.jobs.erasures import held_rows, apply_erasures
from readerbase.jobs.identity import reconcile_bridge
from readerbase.jobs.merges import BatchKeys
from readerbase.operators import enrichment, identity
from readerbase.operators.frames import aggregate, assign, project, union_all
from readerbase.operators.versions import merge_versions
from readerbase.session import run_concurrently
from readerbase.settings import DEFAULTS, SourceSettings
from readerbase.sources.feeds import Feeds
from readerbase.sources.schemas import (
    DEMOGRAPHICS,
    EVENT_FEEDS,
    NEWSLETTER,
    PUSH_SUBSCRIBERS,
    SUBSCRIPTIONS,
    USER_ACCOUNTS,
    WEB_EVENTS,
    Table,
)
from readerbase.sources.warehouse import AppendResult, Warehouse


def refresh_sources(
    feeds: Feeds, warehouse: Warehouse, settings: SourceSettings = DEFAULTS.sources
) -> None:
    """Refresh all eight tables and the identity bridge in one transaction."""

    def append_feed(table: Table) -> None:
        result = append_new_events(warehouse, table, feeds.raw(table), settings)
        if table is WEB_EVENTS:
            reconcile_bridge(warehouse, result.read())

    with warehouse.atomic():
        accounts = merge_accounts(warehouse, feeds.raw(USER_ACCOUNTS))
        updates = [
            partial(merge_subscriptions, warehouse, feeds.raw(SUBSCRIPTIONS)),
            partial(
                merge_push_subscribers, warehouse, feeds.raw(PUSH_SUBSCRIBERS), accounts
            ),
            partial(
                refresh_newsletter, warehouse, feeds.raw(NEWSLETTER), accounts, settings
            ),
            partial(
                refresh_demographics,
                warehouse,
                feeds.raw(DEMOGRAPHICS),
                accounts,
                settings,
            ),
            *(partial(append_feed, table) for table in EVENT_FEEDS),
        ]
        run_concurrently(feeds.spark, call, updates)


def merge_changes(
    warehouse: Warehouse, stored: DataFrame | None, batch: DataFrame, table: Table
) -> DataFrame:
    """Apply ``merge_versions``, excluding versions that the tenant has rejected or erased."""
    merged = merge_versions(
        stored, _exclude_rejected_versions(warehouse, batch, table), table
    )
    return apply_erasures(warehouse, merged, table)


def merge_accounts(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Upsert account versions and hash their emails. Returns the table with each ``action``."""
    return _upsert(warehouse, USER_ACCOUNTS, batch, enrichment.with_hashed_email)


def merge_subscriptions(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Upsert billing states. Returns the table with each row's ``action``."""
    return _upsert(warehouse, SUBSCRIPTIONS, batch)


def merge_push_subscribers(
    warehouse: Warehouse, batch: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Upsert push opt-ins, matched to ``accounts`` by external id. Returns the table."""
    # Rows from a full load have no resolution yet; they all came with their user id.
    fill_resolution = partial(assign, resolution="coalesce(resolution, 'given')")
    with warehouse.atomic():
        stitched = warehouse.stage(identity.stitch_push(batch, accounts))
        return _upsert(warehouse, PUSH_SUBSCRIBERS, stitched, fill_resolution).drop(
            "action"
        )


def refresh_newsletter(
    warehouse: Warehouse,
    snapshot: DataFrame,
    accounts: DataFrame,
    settings: SourceSettings = DEFAULTS.sources,
) -> DataFrame:
    """Replace the email profiles, resolving users by email and adding tiers and rollups."""
    profiles = _filter_snapshot(warehouse, snapshot, NEWSLETTER)
    tiered = enrichment.with_email_tier(
        identity.stitch_newsletter(profiles, accounts), settings
    )
    return warehouse.replace(NEWSLETTER.name, enrichment.with_newsletter_rollup(tiered))


def refresh_demographics(
    warehouse: Warehouse,
    snapshot: DataFrame,
    accounts: DataFrame,
    settings: SourceSettings = DEFAULTS.sources,
) -> DataFrame:
    """Replace third-party matches, resolving by hashed email and masking low-confidence ones."""
    matches = _filter_snapshot(warehouse, snapshot, DEMOGRAPHICS)
    resolved = identity.stitch_demographics(matches, accounts)
    return warehouse.replace(
        DEMOGRAPHICS.name, enrichment.mask_low_confidence_matches(resolved, settings)
    )


def append_new_events(
    warehouse: Warehouse,
    table: Table,
    feed: DataFrame,
    settings: SourceSettings = DEFAULTS.sources,
) -> AppendResult:
    """Append the new events that the feed has loaded since the high-water mark.

    The rows and the updated watermark are committed atomically.
    """
    with warehouse.atomic():
        batch = events.filter_since_watermark(warehouse, table, feed, settings)
        result = events.store(
            warehouse, table, events.prepare_new_events(warehouse, table, batch)
        )
        events.advance_watermark(warehouse, table, batch)
    return result


def load_new_events(
    warehouse: Warehouse,
    table: Table,
    feed: DataFrame,
    settings: SourceSettings = DEFAULTS.sources,
) -> DataFrame:
    """Run ``append_new_events`` and return row counts for the full table by ``event_day``."""
    before = warehouse.find(table.name)
    batch = events.filter_since_watermark(warehouse, table, feed, settings)
    append_new_events(warehouse, table, feed, settings)
    stages = {"before": before, "read": batch, "after": warehouse.read(table.name)}
    event_days = union_all(
        project(
            df,
            table_name=literal(table.name),
            event_day=table.day,
            stage=literal(stage),
        )
        for stage, df in stages.items()
        if df is not None
    )
    return aggregate(
        event_days,
        "table_name",
        "event_day",
        rows_before="count_if(stage = 'before')",
        rows_read="count_if(stage = 'read')",
        rows_added="count_if(stage = 'after') - count_if(stage = 'before')",
        rows_after="count_if(stage = 'after')",
    )


def _upsert(
    warehouse: Warehouse,
    table: Table,
    batch: DataFrame,
    derive_columns: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Merge a batch into the stored rows by key, and return the table with each row's ``action``.

    If the table lacks any batch or derived column, it is fully rewritten to evolve its schema.
    """

    def merge_batch(stored: DataFrame | None) -> DataFrame:
        merged = derive_columns(merge_changes(warehouse, stored, batch, table))
        return merged.selectExpr("* EXCEPT (action)", "action")

    with warehouse.atomic():
        full_merge = merge_batch(stored := warehouse.find(table.name))
        if stored is None or {*full_merge.columns} - {*stored.columns, "action"}:
            return warehouse.replace(table.name, full_merge, audit=["action"])
        keys = BatchKeys(warehouse, batch.select(table.key))
        return keys.upsert(table.name, merge_batch(keys.stored(table.name)))


def _filter_snapshot(
    warehouse: Warehouse, snapshot: DataFrame, table: Table
) -> DataFrame:
    return apply_erasures(
        warehouse, _exclude_rejected_versions(warehouse, snapshot, table), table
    )


def _exclude_rejected_versions(
    warehouse: Warehouse, versions: DataFrame, table: Table
) -> DataFrame:
    """Keep only versions newer than every quarantined or erasure-held version of the same key."""
    cutoff_dfs = [held_rows(warehouse, table)]
    if (quarantine := warehouse.find(table.quarantine)) is not None:
        cutoff_dfs.append(project(quarantine, table.key, held_until="updated_at"))
    if all(df is None for df in cutoff_dfs):
        return versions
    latest_cutoffs = aggregate(
        union_all(cutoff_dfs), table.key, held_until="max(held_until)"
    )
    joined = versions.join(latest_cutoffs, table.key, "left")
    return joined.filter("held_until IS NULL OR updated_at > held_until").drop(
        "held_until"
    )
