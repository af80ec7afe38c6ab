"""Full and incremental loads of a tenant's source tables, with constraint validation.

Both load modes produce the same tables. Accounts are loaded first, because the other feeds are
checked against the valid accounts. Rejected rows are quarantined with a rejection reason.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from operator import call
from typing import NamedTuple

from pyspark.sql import DataFrame

from readerbase.functions import literal
from readerbase.jobs import events, screening
from readerbase.jobs.erasures import apply_erasures
from readerbase.jobs.identity import reconcile_bridge, rebuild_bridge
from readerbase.jobs.merges import revise
from readerbase.jobs.screening import validate_and_replace, validate_rows
from readerbase.jobs.web_profiles import record_event_changes
from readerbase.operators.frames import (
    aggregate,
    assign,
    needs_shuffle,
    project,
    union_all,
)
from readerbase.operators.joins import KeyFilter, flag_members, anti_join_keys
from readerbase.session import run_concurrently
from readerbase.sources.feeds import Feeds
from readerbase.sources.layout import DATE_LAYOUTS, PartitionStats
from readerbase.sources.schemas import (
    DEPENDENT_FEEDS,
    EVENT_FEEDS,
    FEEDS,
    USER_ACCOUNTS,
    WEB_EVENTS,
    DeliveryMode,
    Table,
)
from readerbase.sources.warehouse import Warehouse

QUARANTINE_REASONS = ("invalid", "orphaned", "conflicting")

_RowFilter = Callable[[DataFrame], DataFrame]


class _AccountChanges(NamedTuple):
    """User ids that a batch added to and removed from the accounts; None on the initial load."""

    admitted: KeyFilter | None = None
    withdrawn: KeyFilter | None = None


def load_sources(
    feeds: Feeds,
    warehouse: Warehouse,
    truncate: bool = False,
    keep_stored: bool = False,
) -> DataFrame:
    """Run a full load with ``reload_tables`` and return a row count reconciliation per table."""
    inputs = reload_tables(feeds, warehouse, truncate, keep_stored)
    return union_all(
        run_concurrently(
            feeds.spark, partial(_reconcile_row_counts, warehouse, inputs), FEEDS
        )
    )


def reload_tables(
    feeds: Feeds,
    warehouse: Warehouse,
    truncate: bool = False,
    keep_stored: bool = False,
) -> dict[Table, DataFrame]:
    """Replace the eight source tables, their quarantine tables and the identity bridge.

    Rows ingested from files or streams are read and validated along with the feeds. With
    ``keep_stored``, so are all stored rows missing from the feeds. With ``truncate``, only the
    feeds are loaded and landed files can be ingested again. Erasures are always applied.
    Returns the input rows for each table.
    """
    if truncate and keep_stored:
        raise ValueError("a load cannot both truncate and keep the stored rows")

    def with_carried_rows(
        table: Table, df: DataFrame, stage_fn: _RowFilter | None = None
    ) -> DataFrame:
        for name in (
            [table.name] if keep_stored else [table.landed, table.landed_quarantine]
        ):
            df = _union_carried_rows(df, warehouse.find(name), table, stage_fn)
        return df

    def prepare_table(table: Table) -> PartitionStats | None:
        """Run the steps with no dependency on accounts: load accounts, or compute event stats."""
        if table is USER_ACCOUNTS:
            return validate_and_replace(warehouse, table, inputs[table])
        stats = events.compute_feed_extent(
            warehouse, table, inputs[table], "delivered_at"
        )
        warehouse.set_note(events.high_water_mark(table), None)
        events.advance_watermark(warehouse, table, stats)
        return stats

    def load_table(table: Table) -> None:
        if table.delivery is not DeliveryMode.EVENTS:
            validate_and_replace(warehouse, table, inputs[table], orphan_ids)
            return
        for name in (table.name, table.quarantine):
            warehouse.drop(name)
        validated = validate_rows(
            warehouse,
            table,
            apply_erasures(warehouse, inputs[table], table),
            orphan_ids,
        )
        stats = stats_by_table[table]
        if stats.repeated is not None and needs_shuffle(validated):
            stats = stats.displaced()
        _append_events(
            warehouse, table, validated, stats, partial(rebuild_bridge, warehouse)
        )

    with warehouse.atomic():
        if truncate:
            events.reset_landed_tables(warehouse, FEEDS)
        # The returned DataFrames outlive the transaction, so they must not depend on staged data.
        unstaged_inputs = {
            table: with_carried_rows(table, feeds.raw(table)) for table in FEEDS
        }
        inputs = dict(unstaged_inputs)
        for table in EVENT_FEEDS:
            # Carried-over rows get no delivered_at, since only feed rows advance the watermark.
            delivered = assign(feeds.raw(table), delivered_at="created_at")
            inputs[table] = with_carried_rows(table, delivered, warehouse.stage)
        initial_tables = (USER_ACCOUNTS, *EVENT_FEEDS)
        stats_by_table = dict(
            zip(
                initial_tables,
                run_concurrently(feeds.spark, prepare_table, initial_tables),
            )
        )
        orphan_ids = screening.find_orphan_user_ids(
            warehouse, map(inputs.get, DEPENDENT_FEEDS)
        )
        run_concurrently(feeds.spark, load_table, DEPENDENT_FEEDS)
        screening.record_validated_revisions(warehouse)
    return unstaged_inputs


def load_increment(feeds: Feeds, warehouse: Warehouse) -> None:
    """Incrementally load one batch, which may contain late or replayed data.

    Changes are merged with the affected stored and quarantined rows, snapshots replace their table,
    and new events are appended. Stored events move into or out of quarantine only when their
    account is removed or added.
    """

    def update_table(table: Table, turnover: _AccountChanges) -> None:
        batch = feeds.raw(table)
        if table.delivery is DeliveryMode.EVENTS:
            _load_event_batch(warehouse, table, batch, turnover)
        elif table.delivery is DeliveryMode.SNAPSHOT:
            validate_and_replace(warehouse, table, batch)
        elif validation_is_current:
            screening.validate_and_merge(
                warehouse, table, batch, filter(None, turnover)
            )
        else:
            dfs = [batch, warehouse.find(table.name), warehouse.find(table.quarantine)]
            versions = (df.select(*table.columns) for df in dfs if df is not None)
            validate_and_replace(warehouse, table, union_all(versions))

    def subtract_user_ids(left: DataFrame, right: DataFrame) -> KeyFilter:
        ids = left.select("user_id").join(right, "user_id", "left_anti")
        return KeyFilter(warehouse.stage(ids))

    with warehouse.atomic():
        validation_is_current = screening.is_validation_current(warehouse)
        before, turnover = warehouse.find(USER_ACCOUNTS.name), _AccountChanges()
        update_table(USER_ACCOUNTS, turnover)
        if before is not None:
            after = warehouse.read(USER_ACCOUNTS.name)
            turnover = _AccountChanges(
                subtract_user_ids(after, before), subtract_user_ids(before, after)
            )
        run_concurrently(
            feeds.spark, partial(update_table, turnover=turnover), DEPENDENT_FEEDS
        )
        screening.record_validated_revisions(warehouse)


def _load_event_batch(
    warehouse: Warehouse, table: Table, batch: DataFrame, turnover: _AccountChanges
) -> None:
    """Append new events, and revalidate stored events whose account was added or removed."""

    def update_downstream(loaded: DataFrame) -> None:
        reconcile_bridge(warehouse, loaded, turnover.withdrawn)
        record_event_changes(
            warehouse, revision, loaded, removed=moved_rows.get(table.name)
        )

    layout = DATE_LAYOUTS[table.name]
    revision = warehouse.revision(table.name)
    stats = layout.measure(batch, "created_at")
    events.advance_watermark(warehouse, table, stats)
    new_rows = events.filter_new_rows(
        warehouse, batch, stats, [table.name, table.quarantine]
    )
    users_to_move = {
        table.quarantine: turnover.admitted,
        table.name: turnover.withdrawn,
    }
    moved_rows = {
        name: _pop_user_rows(warehouse, name, users).select(*table.columns)
        for name, users in users_to_move.items()
        if users and warehouse.has(name)
    }
    if moved_rows:
        stats = layout.measure(union_all([batch, *moved_rows.values()]))
    candidates = union_all(
        [apply_erasures(warehouse, new_rows, table), *moved_rows.values()]
    )
    # Three steps read these rows. A large batch is rescanned from its files instead of staged.
    if candidates is not batch and not stats.is_large:
        candidates = warehouse.stage(candidates)
    _append_events(
        warehouse,
        table,
        validate_rows(warehouse, table, candidates),
        stats,
        update_downstream,
    )


def _pop_user_rows(warehouse: Warehouse, name: str, users: KeyFilter) -> DataFrame:
    """Remove the rows of ``users`` from a stored table, and return them."""

    def exclude_users(df: DataFrame) -> DataFrame:
        flagged = flag_members(
            df, users.wanted, "user_id", "move", spread_by=df.columns[0]
        )
        return flagged.filter("NOT move").drop("move")

    return revise(warehouse, name, users, exclude_users)


def _append_events(
    warehouse: Warehouse,
    table: Table,
    validated: DataFrame,
    stats: PartitionStats,
    on_web_events_loaded: Callable[[DataFrame], object],
) -> None:
    """Deduplicate events and append each to the table or its quarantine table.

    Loaded web events are passed to ``on_web_events_loaded`` as soon as they are written.
    """

    def filter_valid(df: DataFrame) -> DataFrame:
        return df.filter("reason IS NULL").selectExpr(*table.columns)

    def append_valid(outliers: DataFrame | None = None) -> None:
        partitioned = events.deduplicate_and_partition(
            warehouse, filter_valid(validated), stats, validated, outliers
        )
        result = warehouse.append(table.name, partitioned)
        if table is WEB_EVENTS:
            on_web_events_loaded(result.read())

    quarantine_rejects = partial(events.quarantine, warehouse, table)
    if (
        staged := events.stage_rejects_and_outliers(warehouse, validated, stats)
    ) is None:
        writes = [append_valid, partial(quarantine_rejects, validated)]
    else:
        writes = [
            partial(append_valid, filter_valid(staged)),
            partial(quarantine_rejects, staged, is_staged=True),
        ]
    run_concurrently(warehouse.spark, call, writes)


def _union_carried_rows(
    feed: DataFrame,
    carried: DataFrame | None,
    table: Table,
    stage_fn: _RowFilter | None,
) -> DataFrame:
    if carried is None:
        return feed
    carried = carried.selectExpr(*table.columns)
    if stage_fn:
        carried = anti_join_keys(
            carried, carried.count(), feed.selectExpr(table.key), stage_fn
        )
    elif table.delivery is not DeliveryMode.CHANGES:
        carried = carried.join(feed.selectExpr(table.key), table.key, "left_anti")
    return feed.unionByName(carried, allowMissingColumns=True)


def _reconcile_row_counts(
    warehouse: Warehouse, read: dict[Table, DataFrame], table: Table
) -> DataFrame:
    """Return one row of counts, taken from the written tables rather than their query plans."""
    outcomes = union_all(
        [
            project(read[table], fate="'read'"),
            project(warehouse.read(table.quarantine), fate="reason"),
            project(warehouse.read(table.name), fate="'loaded'"),
        ]
    )
    return aggregate(
        outcomes,
        table_name=literal(table.name),
        rows_read="count_if(fate = 'read')",
        rows_superseded="count_if(fate = 'read') - count_if(fate <> 'read')",
        **{
            f"rows_{outcome}": f"count_if(fate = '{outcome}')"
            for outcome in (*QUARANTINE_REASONS, "loaded")
        },
    )
