"""Incremental maintenance of identity-stitched web features, without rescanning stored events.

Jobs that modify the events record the rows they added and removed. Each update merges those deltas,
and any device ownership changes since the previous update, into the per-reader totals. Unrecorded
changes to the events, such as a full reload, are detected and trigger a full recompute.
"""

from __future__ import annotations

from operator import call

from pyspark.sql import DataFrame

from readerbase.jobs.merges import BatchKeys
from readerbase.operators import web_totals
from readerbase.operators.features import WEB_PROFILE_EXPRS
from readerbase.operators.frames import union_all
from readerbase.session import run_concurrently
from readerbase.sources.schemas import IDENTITY_BRIDGE, WEB_EVENTS
from readerbase.sources.warehouse import Warehouse

# Per-reader totals and features. The metadata note of the same name stores the events revision
# covered by this table together with PENDING_ACTIVITY.
PROFILES = "web_profiles"
# Recorded activity deltas that have not been applied yet.
PENDING_ACTIVITY = "pending_activity"
# Two append-only tables: signed-out activity per device, for reattribution when its owner changes,
# and event and bounce deltas per reader session, since a session ID can reappear in a later batch.
SIGNED_OUT_ACTIVITY = "signed_out_activity"
SESSIONS = "reader_sessions"
# Snapshot of the identity bridge used by the last profile update.
APPLIED_BRIDGE = "counted_bridge"
# One row per update and changed reader. The note of the same name stores the next batch ID.
CHANGE_LOG = "web_feature_changes"
PROFILE_TABLES = (
    PROFILES,
    PENDING_ACTIVITY,
    SIGNED_OUT_ACTIVITY,
    SESSIONS,
    APPLIED_BRIDGE,
    CHANGE_LOG,
)


def record_event_changes(
    warehouse: Warehouse,
    revision: str,
    added: DataFrame | None = None,
    removed: DataFrame | None = None,
) -> None:
    """Record the web events added and removed since ``revision``.

    Call this in the same atomic block as the change. It is a no-op for tenants without profiles.
    """
    if warehouse.note(PROFILES) != revision:
        return
    for sign, events in ((1, added), (-1, removed)):
        if events is not None:
            warehouse.append(
                PENDING_ACTIVITY, web_totals.aggregate_activity(events, sign)
            )
    warehouse.set_note(PROFILES, warehouse.revision(WEB_EVENTS.name))


def update_profiles(warehouse: Warehouse, batch_id: int | None = None) -> DataFrame:
    """Upsert and log the readers whose events have changed, and return features for all readers.

    The result equals ``features.web_profile`` over the stored events, stitched with the stored
    identity bridge. ``batch_id`` is written to the change log's ``delivery`` column and defaults to
    the next in sequence. A full recompute resets the change log.
    """
    with warehouse.atomic():
        if warehouse.note(PROFILES) != (
            revision := warehouse.revision(WEB_EVENTS.name)
        ):
            for name in PROFILE_TABLES:
                warehouse.drop(name)
            warehouse.set_note(PROFILES, revision)
            record_event_changes(
                warehouse, revision, added=warehouse.read(WEB_EVENTS.name)
            )
        if (pending := warehouse.find(PENDING_ACTIVITY)) is None:
            pending = web_totals.aggregate_activity(
                warehouse.read(WEB_EVENTS.name, partitions=[])
            )
        if batch_id is None:
            batch_id = warehouse.note(CHANGE_LOG) or 0

        changes = warehouse.stage(_compute_reader_changes(warehouse, pending))
        signed_out = pending.filter("user_id IS NULL").drop("user_id")
        writes = [
            lambda: _apply_changes(warehouse, changes, batch_id),
            lambda: warehouse.append(SIGNED_OUT_ACTIVITY, signed_out),
        ]
        run_concurrently(warehouse.spark, call, writes)
        warehouse.drop(PENDING_ACTIVITY)
        warehouse.snapshot(IDENTITY_BRIDGE.name, APPLIED_BRIDGE)
        warehouse.set_note(CHANGE_LOG, batch_id + 1)
    return warehouse.read(PROFILES).selectExpr("user_id", *WEB_PROFILE_EXPRS)


def _compute_reader_changes(warehouse: Warehouse, pending: DataFrame) -> DataFrame:
    bridge = warehouse.read(IDENTITY_BRIDGE.name)
    reattributed = None
    if (applied_bridge := warehouse.find(APPLIED_BRIDGE)) is not None:
        owner_changes = warehouse.stage(
            web_totals.find_owner_changes(applied_bridge, bridge)
        )
        history = BatchKeys(
            warehouse, owner_changes.select(IDENTITY_BRIDGE.key)
        ).stored(SIGNED_OUT_ACTIVITY)
        reattributed = web_totals.reattribute_activity(history, owner_changes)
    return union_all([web_totals.attribute_activity(pending, bridge), reattributed])


def _apply_changes(warehouse: Warehouse, changes: DataFrame, batch_id: int) -> None:
    prior_sessions = None
    if warehouse.has(SESSIONS):
        prior_sessions = BatchKeys(
            warehouse, changes.select("user_id", "session_id")
        ).stored(SESSIONS)
    # Read the appended deltas back so they are aggregated only once and already grouped by session.
    tasks = [
        lambda: warehouse.append(
            SESSIONS, web_totals.aggregate_session_deltas(changes)
        ).read(),
        lambda: BatchKeys(warehouse, changes.select("user_id")),
    ]
    session_deltas, user_keys = run_concurrently(warehouse.spark, call, tasks)
    count_deltas = web_totals.session_count_deltas(session_deltas, prior_sessions)
    updated = warehouse.stage(
        web_totals.updated_profiles(changes, count_deltas, user_keys.stored(PROFILES))
    )

    log_exprs = (
        f"{batch_id:d} AS delivery",
        "user_id",
        *web_totals.EVENT_DELTA_COLUMNS,
        *WEB_PROFILE_EXPRS,
    )
    writes = [
        lambda: user_keys.rewrite(
            PROFILES, updated.filter("events > 0").drop(*web_totals.EVENT_DELTA_COLUMNS)
        ),
        lambda: warehouse.append(CHANGE_LOG, updated.selectExpr(*log_exprs)),
    ]
    run_concurrently(warehouse.spark, call, writes)
