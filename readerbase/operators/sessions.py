"""Sessionization of web events into sessions and visits, with bounce detection."""

from __future__ import annotations

from pyspark.sql import DataFrame

from readerbase.operators.frames import aggregate, project
from readerbase.settings import DEFAULTS, SourceSettings

SESSION_KEY = ("user_pseudo_id", "session_id")
SESSION_INPUTS = (*SESSION_KEY, "event_timestamp", "engagement_time_msec")

SESSION_AGGREGATES = {
    "started_at": "min(event_timestamp)",
    "ended_at": "max(event_timestamp)",
    "event_count": "count(*)",
    "engagement_msec": "sum(engagement_time_msec)",
}


def session_bounces(
    events: DataFrame, settings: SourceSettings = DEFAULTS.sources
) -> DataFrame:
    """Aggregate deduplicated ``events`` by device and session ID, ignoring inactivity gaps."""
    sessions = aggregate(
        events.filter("session_id IS NOT NULL"), *SESSION_KEY, **SESSION_AGGREGATES
    )
    return _with_bounced(sessions, settings)


def build_visit_fragments(
    events: DataFrame, settings: SourceSettings = DEFAULTS.sources
) -> DataFrame:
    """Pre-aggregate deduplicated events by session and tumbling window of the inactivity gap.

    A session's events within one window always belong to the same visit, so even a high-volume
    session leaves only one row per window for ``merge_visits`` to sort.
    """
    seconds = "bigint(event_timestamp - TIMESTAMP_NTZ '0001-01-01 00:00:00')"
    time_bucket = f"{seconds} DIV {settings.visit_gap_minutes * 60} AS slot"
    session_events = events.filter("session_id IS NOT NULL")
    return aggregate(
        session_events, *SESSION_KEY, time_bucket, **SESSION_AGGREGATES
    ).drop("slot")


def merge_visits(
    fragments: DataFrame, settings: SourceSettings = DEFAULTS.sources
) -> DataFrame:
    """Merge a session's fragments or existing visits that are at most the inactivity gap apart."""
    window_spec = f"PARTITION BY {', '.join(SESSION_KEY)} ORDER BY started_at"
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    idle_time = f"started_at - max(ended_at) OVER ({window_spec} {preceding_frame})"
    is_new_visit = f"{idle_time} > INTERVAL {settings.visit_gap_minutes} MINUTES"
    flagged = project(fragments, "*", opens_visit=is_new_visit)
    numbered = project(
        flagged, "*", visit=f"count_if(opens_visit) OVER ({window_spec})"
    )
    visits = aggregate(
        numbered,
        *SESSION_KEY,
        "visit",
        started_at="min(started_at)",
        ended_at="max(ended_at)",
        event_count="sum(event_count)",
        engagement_msec="sum(engagement_msec)",
    )
    return _with_bounced(visits.drop("visit"), settings)


def _with_bounced(visits: DataFrame, settings: SourceSettings) -> DataFrame:
    is_bounce = f"event_count = 1 AND engagement_msec < {settings.bounce_below_msec}"
    return project(visits, "*", bounced=is_bounce)
