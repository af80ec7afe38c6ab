"""Web features maintained incrementally from running totals, without rescanning events.

*Activity* is event counts grouped by user, device, session and day. The counts are signed, so a
retraction is just activity with negative counts. Most totals are plain sums of activity. Distinct
sessions and days are reference-counted: each is included while its net event count is positive.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from readerbase.functions import literal
from readerbase.operators.features import PROFILE_COUNTS, WEB_PROFILE_EXPRS
from readerbase.operators.frames import aggregate, assign, project, union_all
from readerbase.operators.identity import stitch_events
from readerbase.operators.joins import lookup_join

# Per-reader event deltas: new events, then past events gained or lost when a device changes owner.
EVENT_DELTA_COLUMNS = ("events_added", "events_claimed", "events_lost")

_SESSION_DATE_COLUMNS = ("session_id", "event_date")
_COUNT_AGGREGATES = PROFILE_COUNTS | {"bounces": "count_if(is_bounce)"}
_TOTAL_COLUMNS = (*PROFILE_COUNTS, "sessions", "bounced_sessions")


def aggregate_activity(events_df: DataFrame, sign: int = 1) -> DataFrame:
    """Aggregate deduplicated events into activity counts. A ``sign`` of -1 retracts them."""
    signed_exprs = {
        name: f"{sign} * {count_expr}" for name, count_expr in _COUNT_AGGREGATES.items()
    }
    return aggregate(
        events_df, "user_id", "user_pseudo_id", *_SESSION_DATE_COLUMNS, **signed_exprs
    )


def find_owner_changes(old_bridge_df: DataFrame, new_bridge_df: DataFrame) -> DataFrame:
    """Return devices whose owner changed. A null ``old_owner`` or ``new_owner`` means no owner."""
    old_df = project(old_bridge_df, "user_pseudo_id", old_owner="user_id")
    new_df = project(new_bridge_df, "user_pseudo_id", new_owner="user_id")
    return old_df.join(new_df, "user_pseudo_id", "full").filter(
        "NOT (old_owner <=> new_owner)"
    )


def attribute_activity(new_activity_df: DataFrame, bridge_df: DataFrame) -> DataFrame:
    """Convert new activity to reader deltas. Signed-out activity goes to the device owner, if any."""
    stitched_df = stitch_events(
        new_activity_df, bridge_df, spread_by=", ".join(_SESSION_DATE_COLUMNS)
    )
    delta_exprs = dict(zip(EVENT_DELTA_COLUMNS, ("events", "0L", "0L")))
    return project(
        stitched_df.filter("user_id IS NOT NULL"),
        "user_id",
        *_SESSION_DATE_COLUMNS,
        *_COUNT_AGGREGATES,
        **delta_exprs,
    )


def reattribute_activity(
    signed_out_df: DataFrame, owner_changes_df: DataFrame
) -> DataFrame:
    """Return deltas that move past signed-out activity between owners from ``find_owner_changes``."""
    history_df = lookup_join(
        signed_out_df,
        owner_changes_df,
        "user_pseudo_id",
        spread_by=", ".join(_SESSION_DATE_COLUMNS),
    )
    unpivoted_df = project(
        history_df, "*", "stack(2, old_owner, -1, new_owner, 1) AS (user_id, sign)"
    )
    deltas_df = assign(
        unpivoted_df.filter("user_id IS NOT NULL"),
        **{name: f"sign * {name}" for name in _COUNT_AGGREGATES},
    )
    delta_exprs = dict(
        zip(EVENT_DELTA_COLUMNS, ("0L", "greatest(events, 0)", "greatest(-events, 0)"))
    )
    return project(
        deltas_df, "user_id", *_SESSION_DATE_COLUMNS, *_COUNT_AGGREGATES, **delta_exprs
    )


def aggregate_session_deltas(deltas_df: DataFrame) -> DataFrame:
    """Sum the event and bounce deltas per reader and session."""
    with_session_df = deltas_df.filter("session_id IS NOT NULL")
    return aggregate(
        with_session_df, "user_id", "session_id", **_sum_exprs(["events", "bounces"])
    )


def session_count_deltas(
    session_deltas_df: DataFrame, history_df: DataFrame | None
) -> DataFrame:
    """Return each session's change (1, 0 or -1) to the session and bounced session counts."""

    def build_delta_expr(column: str) -> str:
        return f"int(sum({column}) > 0) - int(sum(if(is_new, 0, {column})) > 0)"

    existing_df = (
        None if history_df is None else project(history_df, "*", is_new="false")
    )
    combined_df = union_all(
        [project(session_deltas_df, "*", is_new="true"), existing_df]
    )
    delta_exprs = {
        "sessions": build_delta_expr("events"),
        "bounced_sessions": build_delta_expr("bounces"),
    }
    return aggregate(combined_df, "user_id", "session_id", **delta_exprs)


def updated_profiles(
    deltas_df: DataFrame,
    session_count_deltas_df: DataFrame,
    stored_df: DataFrame | None,
) -> DataFrame:
    """Return ``EVENT_DELTA_COLUMNS``, new totals and ``WEB_PROFILE_EXPRS`` per changed reader.

    Daily event counts are stored in a map column, which stays small with at most one entry per day.
    """
    sum_exprs = _sum_exprs([*_TOTAL_COLUMNS, *EVENT_DELTA_COLUMNS])
    combined_df = deltas_df.unionByName(
        session_count_deltas_df, allowMissingColumns=True
    )
    daily_df = aggregate(combined_df, "user_id", "event_date", **sum_exprs)
    day_entries = (
        "collect_list(struct(event_date, events)) FILTER (WHERE event_date IS NOT NULL)"
    )
    totals_df = aggregate(
        daily_df, "user_id", **sum_exprs, day_events=f"map_from_entries({day_entries})"
    )
    if stored_df is not None:
        map_args = "day_events, coalesce(old.day_events, map())"
        totals_df = assign(
            totals_df.join(
                project(stored_df, "user_id", old="struct(*)"), "user_id", "left"
            ),
            **{name: f"{name} + coalesce(old.{name}, 0)" for name in _TOTAL_COLUMNS},
            day_events=f"map_zip_with({map_args}, (day, a, b) -> coalesce(a, 0) + coalesce(b, 0))",
        ).drop("old")
    totals_df = assign(
        totals_df, day_events="map_filter(day_events, (day, held) -> held > 0)"
    )
    totals_df = assign(
        totals_df, days="size(day_events)", last_day="array_max(map_keys(day_events))"
    )
    return assign(totals_df, **WEB_PROFILE_EXPRS)


def monthly_activity(events_df: DataFrame) -> DataFrame:
    """Aggregate deduplicated signed-in events by the first day of the month after their arrival."""
    known_from_expr = "add_months(trunc(date(created_at), 'MONTH'), 1) AS known_from"
    return aggregate(
        events_df.filter("user_id IS NOT NULL"),
        "user_id",
        *_SESSION_DATE_COLUMNS,
        known_from_expr,
        **_COUNT_AGGREGATES,
    )


def monthly_increments(monthly_df: DataFrame) -> DataFrame:
    """Return monthly increments to each reader's totals. Sessions and days count when first seen."""

    def mark_first_seen(column: str, condition: str, count_column: str) -> DataFrame:
        filtered_df = monthly_df.filter(f"{column} IS NOT NULL AND {condition}")
        earliest_df = aggregate(
            filtered_df, "user_id", column, known_from="min(known_from)"
        )
        return project(earliest_df, "user_id", "known_from", **{count_column: "1L"})

    combined_df = monthly_df
    for first_seen_df in (
        mark_first_seen("session_id", "true", "sessions"),
        mark_first_seen("session_id", "bounces > 0", "bounced_sessions"),
        mark_first_seen("event_date", "true", "days"),
    ):
        combined_df = combined_df.unionByName(first_seen_df, allowMissingColumns=True)
    sum_exprs = _sum_exprs([*_TOTAL_COLUMNS, "days"])
    return aggregate(
        combined_df, "user_id", "known_from", **sum_exprs, last_day="max(event_date)"
    )


def profiles_as_of(increments_df: DataFrame, cutoff: date) -> DataFrame:
    """Return the point-in-time ``features.web_profile`` at ``cutoff``, the first day of a month."""
    as_of_df = increments_df.filter(f"known_from <= {literal(cutoff)}")
    totals_df = aggregate(
        as_of_df,
        "user_id",
        **_sum_exprs([*_TOTAL_COLUMNS, "days"]),
        last_day="max(last_day)",
    )
    return project(totals_df, "user_id", **WEB_PROFILE_EXPRS)


def _sum_exprs(columns: Iterable[str]) -> dict[str, str]:
    return {name: f"coalesce(sum({name}), 0)" for name in columns}
