"""Upsell offer triggers for non-paying readers who are likely to subscribe."""

from __future__ import annotations

from pyspark.sql import DataFrame

from readerbase.functions import literal
from readerbase.operators.frames import aggregate, project
from readerbase.operators.identity import stitch_events
from readerbase.operators.joins import lookup_join
from readerbase.settings import DEFAULTS, UpsellSettings

_STORE_COLUMNS = ("persona_label", "subscription_propensity_score")


def select_prospects(
    store: DataFrame,
    accounts: DataFrame,
    subscription_history: DataFrame,
    settings: UpsellSettings = DEFAULTS.upsell,
) -> DataFrame:
    """Return accounts eligible for an offer by persona or score, with their ``paying_switches``."""
    eligible = store.filter(
        f"persona_label = {literal(settings.persona)}"
        f" OR subscription_propensity_score >= {literal(settings.min_score)}"
    )
    prospects = eligible.select("user_id", *_STORE_COLUMNS).join(
        accounts, "user_id", "left_semi"
    )
    return prospects.join(paying_switches(subscription_history), "user_id", "left")


def paying_switches(subscription_history: DataFrame) -> DataFrame:
    """Return the sorted timestamps at which each reader started or stopped paying.

    A reader is paying while any subscription is active, and each subscription version is valid
    until the next one. Renewals, overlaps and back-to-back subscriptions cancel out, so a reader's
    list grows only with actual lapses.
    """
    versions = subscription_history.select(
        "subscription_id", "updated_at", "user_id", "status"
    ).distinct()
    valid_to = (
        "lead(updated_at) OVER (PARTITION BY subscription_id ORDER BY updated_at)"
    )
    active = project(versions, "*", until=valid_to).filter("status = 'active'")
    deltas = project(
        active, "user_id", "stack(2, updated_at, 1, until, -1) AS (at, step)"
    )
    net_deltas = aggregate(
        deltas.filter("at IS NOT NULL"), "user_id", "at", step="sum(step)"
    )
    active_count = "sum(step) OVER (PARTITION BY user_id ORDER BY at)"
    transitions = project(
        net_deltas.filter("step <> 0"), "*", held=active_count
    ).filter("held IN (0, step)")
    return aggregate(
        transitions, "user_id", paying_switches="sort_array(collect_list(at))"
    )


def signals(
    events: DataFrame,
    bridge: DataFrame,
    prospects: DataFrame,
    settings: UpsellSettings = DEFAULTS.upsell,
) -> DataFrame:
    """Return signal events, including signed-out ones, of ``prospects`` not paying at the time."""
    event_cols = ("event_id", "user_id", "event_date", "event_timestamp")
    signal_events = events.filter(f"event_name = {literal(settings.signal_event)}")
    stitched = stitch_events(
        signal_events.select(*event_cols, "user_pseudo_id"), bridge
    )
    joined = lookup_join(
        stitched, project(prospects, "*", wanted="true"), "user_id", "event_id"
    )
    num_transitions = (
        "coalesce(array_size(filter(paying_switches, at -> at <= event_timestamp)), 0)"
    )
    return joined.filter(f"wanted AND {num_transitions} % 2 = 0").select(
        *event_cols, *_STORE_COLUMNS
    )


def weekly_triggers(
    new_signals: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Merge new signals with ``existing`` triggers, keeping the earliest per reader and week."""
    triggers = project(
        new_signals,
        "user_id",
        "event_id",
        *_STORE_COLUMNS,
        week_start="trunc(event_date, 'WEEK')",
        triggered_at="event_timestamp",
        signals="1L",
    )
    merged = aggregate(
        triggers if existing is None else triggers.unionByName(existing),
        "user_id",
        "week_start",
        first=f"min(struct(triggered_at, event_id, {', '.join(_STORE_COLUMNS)}))",
        signals="sum(signals)",
    )
    earliest_cols = [
        f"first.{name}" for name in ("event_id", "triggered_at", *_STORE_COLUMNS)
    ]
    return project(
        merged,
        "user_id",
        "week_start",
        *earliest_cols[:2],
        "signals",
        *earliest_cols[2:],
    )
