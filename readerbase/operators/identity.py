"""Identity resolution: match devices, emails, email hashes and external ids to accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from readerbase.functions import email_hash, first_match, match_key
from readerbase.operators.frames import aggregate, assign, project
from readerbase.operators.joins import lookup_join
from readerbase.sources.schemas import IDENTITY_BRIDGE
from readerbase.sources.scratch import materialize


def distinct_user_devices(events: DataFrame) -> DataFrame:
    """Return the distinct user-device pairs of signed-in events."""
    return (
        events.filter("user_id IS NOT NULL")
        .selectExpr("user_id", "user_pseudo_id")
        .distinct()
    )


def identity_pairs(events: DataFrame) -> DataFrame:
    """Return user-device pairs with the user's device count and the device's user count."""
    pairs = materialize(distinct_user_devices(events))
    per_user = aggregate(pairs, "user_id", devices_of_user="count(*)")
    per_device = aggregate(pairs, "user_pseudo_id", users_of_device="count(*)")
    joined = lookup_join(pairs, per_user, "user_id", spread_by="user_pseudo_id")
    joined = lookup_join(joined, per_device, "user_pseudo_id", spread_by="user_id")
    return joined.selectExpr(
        "user_id", "user_pseudo_id", "devices_of_user", "users_of_device"
    )


def aggregate_device_usage(events: DataFrame) -> DataFrame:
    """Return the first and last event time per device and user; a null user means signed out.

    Only min and max are used, so duplicates and arrival order do not affect the result.
    """
    range_exprs = {"earliest": "min(event_timestamp)", "latest": "max(event_timestamp)"}
    return aggregate(events, "user_pseudo_id", "user_id", **range_exprs)


def merge_device_usage(device_usage: DataFrame) -> DataFrame:
    """Merge several batches of ``aggregate_device_usage`` into one row per device and user."""
    range_exprs = {"earliest": "min(earliest)", "latest": "max(latest)"}
    return aggregate(device_usage, "user_pseudo_id", "user_id", **range_exprs)


def device_usage_from_bridge(bridge: DataFrame) -> DataFrame:
    """Derive device usage from a bridge without its events, dating owners to ``first_seen_at``."""
    range_exprs = {"earliest": "first_seen_at", "latest": "last_seen_at"}
    return project(bridge, "user_pseudo_id", "user_id", **range_exprs)


def resolve_device_owners(device_usage: DataFrame) -> DataFrame:
    """Return the bridge columns for every device; ``user_id`` is null if no user signed in.

    The owner is the user of the earliest signed-in event, with ties broken by the smallest id.
    """
    devices = aggregate(
        device_usage,
        "user_pseudo_id",
        user_id="min(if(user_id IS NULL, NULL, struct(earliest, user_id))).user_id",
        first_seen_at="min(earliest)",
        last_seen_at="max(latest)",
    )
    return project(devices, "*", bridge_id="sha2(user_pseudo_id, 256)")


def bridge_from_device_usage(device_usage: DataFrame) -> DataFrame:
    """Build the identity bridge, with one owner for each device that has a signed-in user."""
    return resolve_device_owners(device_usage).filter("user_id IS NOT NULL")


def build_bridge(events: DataFrame) -> DataFrame:
    """Build the identity bridge from web events."""
    return bridge_from_device_usage(aggregate_device_usage(events))


def extend_bridge(bridge: DataFrame, new_events: DataFrame) -> DataFrame:
    """Incrementally update the bridge with ``new_events``, without rereading older events.

    An existing device keeps its owner, and its first/last seen range can only widen. ``action`` is
    'inserted', 'widened' or 'unchanged'.
    """
    updates = project(
        resolve_device_owners(aggregate_device_usage(new_events)),
        "user_pseudo_id",
        arrived="struct(*)",
    )
    is_widened = (
        "arrived.first_seen_at < first_seen_at OR arrived.last_seen_at > last_seen_at"
    )
    merged = assign(
        bridge.join(updates, "user_pseudo_id", "full"),
        user_id="coalesce(user_id, arrived.user_id)",
        first_seen_at="least(first_seen_at, arrived.first_seen_at)",
        last_seen_at="greatest(last_seen_at, arrived.last_seen_at)",
        bridge_id="coalesce(bridge_id, arrived.bridge_id)",
        action=first_match(
            [("user_id IS NULL", "inserted"), (is_widened, "widened")], "unchanged"
        ),
    )
    return merged.filter("user_id IS NOT NULL").selectExpr(
        *IDENTITY_BRIDGE.columns, "action"
    )


def stitch_events(
    events: DataFrame, bridge: DataFrame, spread_by: str = "event_id"
) -> DataFrame:
    """Attribute signed-out events to the owner of their device."""
    owners = project(bridge, match_on="user_pseudo_id", owner_id="user_id", owners="1")
    return _fill_missing_user_ids(events, "user_pseudo_id", owners, spread_by)


def stitch_newsletter(profiles: DataFrame, accounts: DataFrame) -> DataFrame:
    """Resolve newsletter profiles to ``accounts`` by current email address."""
    return stitch_by_key(
        profiles, match_key("email"), accounts, match_key("email"), "record_id"
    )


def stitch_demographics(matches: DataFrame, accounts: DataFrame) -> DataFrame:
    """Resolve third-party matches to ``accounts`` by the hash of the current email address."""
    join_key = match_key("hashed_email")
    return stitch_by_key(matches, join_key, accounts, email_hash("email"), "demo_id")


def stitch_push(subscribers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Resolve push subscribers to ``accounts`` by ``external_id``, the device-reported user id."""
    join_key = match_key("external_id")
    return stitch_by_key(subscribers, join_key, accounts, "user_id", "subscriber_id")


def stitch_by_key(
    df: DataFrame, join_key: str, accounts: DataFrame, account_key: str, spread_by: str
) -> DataFrame:
    """Fill null user ids where ``join_key`` equals the ``account_key`` of exactly one account.

    ``accounts`` must have one row per user. No rows are added or dropped, and existing user ids are
    never overwritten. ``resolution`` is 'given', 'stitched', 'ambiguous' or 'unmatched'.
    """
    keyed_accounts = project(accounts, "user_id", match_on=account_key)
    owners = aggregate(
        keyed_accounts, "match_on", owner_id="min(user_id)", owners="count(*)"
    )
    return _fill_missing_user_ids(df, join_key, owners, spread_by)


def _fill_missing_user_ids(
    df: DataFrame, join_key: str, owners: DataFrame, spread_by: str
) -> DataFrame:
    """Fill null user ids from ``owners``. Rows that already have a user id skip the join."""
    unresolved = project(df.filter("user_id IS NULL"), "*", match_on=join_key)
    resolution_cases = [("owners = 1", "stitched"), ("owners > 1", "ambiguous")]
    columns = {name: name for name in df.columns} | {
        "user_id": "if(owners = 1, owner_id, NULL)",
        "resolution": first_match(resolution_cases, "unmatched"),
    }
    identified = assign(df.filter("user_id IS NOT NULL"), resolution="'given'")
    return identified.unionByName(
        project(lookup_join(unresolved, owners, "match_on", spread_by), **columns)
    )


def resolution_rate(stitched: DataFrame) -> DataFrame:
    """Return one row with the given, stitched and unresolved row counts and the resolved share."""
    return aggregate(
        stitched,
        total_rows="count(*)",
        given_rows="count_if(resolution = 'given')",
        stitched_rows="count_if(resolution = 'stitched')",
        unresolved_rows="count_if(resolution NOT IN ('given', 'stitched'))",
        resolved_share="try_divide(count_if(resolution IN ('given', 'stitched')), count(*))",
    )
