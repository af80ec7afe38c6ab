"""Chronological web activity and persona history per reader."""

from __future__ import annotations

from pyspark.sql import DataFrame

from readerbase.operators.frames import project
from readerbase.operators.identity import stitch_events
from readerbase.operators.joins import flag_members
from readerbase.operators.ranking import rank_within

TIMELINE_COLUMNS = (
    "resolution",
    "user_pseudo_id",
    "event_name",
    "event_date",
    "event_timestamp",
    "session_id",
    "device_category",
    "page_category",
    "page_path",
    "engagement_time_msec",
)


def build_timelines(
    events: DataFrame, bridge: DataFrame, readers: DataFrame
) -> DataFrame:
    """Filter deduplicated ``events`` to ``readers`` and add a 1-based ``position`` per reader."""
    user_ids = readers.filter("user_id IS NOT NULL").select("user_id").distinct()
    stitched = stitch_events(events, bridge.join(user_ids, "user_id", "left_semi"))
    matched = flag_members(stitched, user_ids, "user_id", "wanted", "event_id").filter(
        "wanted"
    )
    timeline_events = matched.select("event_id", "user_id", *TIMELINE_COLUMNS)
    ranked = rank_within(timeline_events, "user_id", ["event_timestamp", "event_id"])
    return ranked.selectExpr(
        "event_id", "user_id", "rank AS position", *TIMELINE_COLUMNS
    )


def persona_spells(snapshots: DataFrame) -> DataFrame:
    """Collapse a reader's consecutive ``snapshots`` with the same persona into one SCD Type 2 row.

    ``valid_to`` is the start of the next period, or null for the current one. The run ID and
    features come from the period's first snapshot. Each reader has one row per snapshot, so window
    partitions are bounded by the number of snapshot dates.
    """
    user_window = "OVER (PARTITION BY user_id ORDER BY snapshot_date)"
    numbered = project(
        snapshots,
        "*",
        previous_label=f"lag(persona_label) {user_window}",
        place=f"row_number() {user_window}",
        places="count(*) OVER (PARTITION BY user_id)",
    )
    return numbered.filter("place = 1 OR persona_label <> previous_label").selectExpr(
        "user_id",
        "snapshot_date AS valid_from",
        f"lead(snapshot_date) {user_window} AS valid_to",
        "persona_label",
        "previous_label",
        f"int(coalesce(lead(place) {user_window}, places + 1) - place) AS snapshots",
        "run_id",
        "total_sessions",
        "days_since_last_visit",
        "has_subscription",
    )
