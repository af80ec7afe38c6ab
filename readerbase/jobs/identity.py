"""Maintain the identity bridge and the stitched events."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from readerbase.functions import literal
from readerbase.jobs.erasures import held_rows, apply_erasures
from readerbase.jobs.merges import BatchKeys
from readerbase.operators import identity
from readerbase.operators.frames import from_records, union_all
from readerbase.operators.joins import KeyFilter
from readerbase.operators.timelines import build_timelines
from readerbase.session import run_concurrently
from readerbase.sources.layout import DAILY_LAYOUT
from readerbase.sources.schemas import IDENTITY_BRIDGE, WEB_EVENTS
from readerbase.sources.warehouse import Warehouse

# When each device was used, per account and anonymously. The bridge is derived from this table.
DEVICE_SIGHTINGS = "device_sightings"
STITCHED_EVENTS = "stitched_web_events"


def rebuild_bridge(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Rebuild the bridge from the full event history and return it."""
    with warehouse.atomic():
        usage = identity.aggregate_device_usage(
            apply_erasures(warehouse, events, WEB_EVENTS)
        )
        owners = identity.bridge_from_device_usage(
            warehouse.replace(DEVICE_SIGHTINGS, usage)
        )
        return warehouse.replace(
            IDENTITY_BRIDGE.name, _exclude_retired_devices(warehouse, owners)
        )


def reconcile_bridge(
    warehouse: Warehouse, new_events: DataFrame, removed_users: KeyFilter | None = None
) -> None:
    """Update the bridge to match a full rebuild, rewriting only the affected partitions.

    A late-arriving earlier sign-in reassigns a device; a later sign-in never does. Events from
    ``removed_users`` are excluded. Erasures must already have been applied to ``new_events``.
    """
    with warehouse.atomic():
        if not (
            removed_users
            or any(map(warehouse.has, (IDENTITY_BRIDGE.name, DEVICE_SIGHTINGS)))
        ):
            rebuild_bridge(warehouse, new_events)
            return
        if warehouse.has(IDENTITY_BRIDGE.name) and not warehouse.has(DEVICE_SIGHTINGS):
            bridge = warehouse.read(IDENTITY_BRIDGE.name)
            warehouse.replace(
                DEVICE_SIGHTINGS, identity.device_usage_from_bridge(bridge)
            )
        new_usage, removed_usage = (
            warehouse.stage(identity.aggregate_device_usage(new_events)),
            None,
        )
        if removed_users and warehouse.has(DEVICE_SIGHTINGS):
            removed_usage = removed_users.of(warehouse.read(DEVICE_SIGHTINGS))
        device_keys = BatchKeys(
            warehouse, union_all([new_usage, removed_usage]).select(IDENTITY_BRIDGE.key)
        )
        usage = union_all([new_usage, device_keys.stored(DEVICE_SIGHTINGS)])
        if removed_users:
            usage = usage.join(removed_users.wanted, "user_id", "left_anti")
        merged = warehouse.stage(identity.merge_device_usage(usage))
        owners = _exclude_retired_devices(
            warehouse, identity.bridge_from_device_usage(merged)
        )
        outputs = {DEVICE_SIGHTINGS: merged, IDENTITY_BRIDGE.name: owners}
        run_concurrently(
            warehouse.spark,
            lambda name: device_keys.rewrite(name, outputs[name]),
            outputs,
        )


def update_bridge(warehouse: Warehouse, new_events: DataFrame) -> DataFrame:
    """Extend the bridge without reassigning devices, and return it with each row's ``action``."""
    bridge = warehouse.find(IDENTITY_BRIDGE.name)
    if bridge is None:
        bridge = from_records(warehouse.spark, [], IDENTITY_BRIDGE.ddl)
    extended = identity.extend_bridge(
        bridge, apply_erasures(warehouse, new_events, WEB_EVENTS)
    )
    with warehouse.atomic():
        # The usage table is now stale, so the next reconciliation reseeds it from the bridge.
        warehouse.drop(DEVICE_SIGHTINGS)
        active = _exclude_retired_devices(warehouse, extended)
        return warehouse.replace(IDENTITY_BRIDGE.name, active, audit=["action"])


def write_stitched_events(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Write deduplicated events, attributing signed-out ones to the device owner in the bridge."""
    stitched = identity.stitch_events(events, warehouse.read(IDENTITY_BRIDGE.name))
    partitioned = DAILY_LAYOUT.measure(events).gather(stitched, drop_copies=True)
    return warehouse.replace(STITCHED_EVENTS, partitioned)


def read_timelines(
    warehouse: Warehouse, readers: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the ordered web events of ``readers`` from ``start_date`` to ``end_date``, inclusive.

    Signed-out events are attributed to the device owner. Partitions outside the range are pruned.
    """
    date_filter = f"event_date BETWEEN {literal(start_date)} AND {literal(end_date)}"
    events = warehouse.read(WEB_EVENTS.name).filter(date_filter)
    return build_timelines(events, warehouse.read(IDENTITY_BRIDGE.name), readers)


def _exclude_retired_devices(warehouse: Warehouse, bridge: DataFrame) -> DataFrame:
    """Drop the devices of erased readers, so that a new owner cannot inherit their history."""
    retired = held_rows(warehouse, IDENTITY_BRIDGE)
    return (
        bridge
        if retired is None
        else bridge.join(retired, IDENTITY_BRIDGE.key, "left_anti")
    )
