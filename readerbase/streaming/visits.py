"""Sessionize streaming web events into visits, merging late data into the stored table.

A ``session_window`` keeps each open visit in Spark's state store, so its hits do not rewrite stored
visits. Once the watermark passes a visit, it is merged into the table. Stateful operators drop hits
behind the watermark, but no hit may be lost, so each micro-batch contains three tagged parts:

    closed      visits finalized by the watermark
    admitted    IDs of the hits accepted into state
    hit         all hits; new hits that were not admitted are late and merge into stored visits

At the end of a run, open visits are read from the state store and provisionally written to the
table. Visits only grow, so a provisional visit is later retracted by merging in negated totals.

A backfill's older hits are always treated as late, so state holds only its last few days.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import session_window

from readerbase.functions import literal
from readerbase.jobs import events
from readerbase.jobs.merges import BatchKeys
from readerbase.operators import sessions
from readerbase.operators.frames import assign, project
from readerbase.operators.sessions import (
    SESSION_AGGREGATES,
    SESSION_INPUTS,
    SESSION_KEY,
)
from readerbase.settings import DEFAULTS, SourceSettings
from readerbase.sources.layout import DAILY_LAYOUT
from readerbase.sources.schemas import WEB_EVENTS
from readerbase.sources.warehouse import Warehouse
from readerbase.streaming.file_stream import FileStream

VISITS = "visits"
# Tables tracking the hits already counted and the open visits provisionally written to ``VISITS``.
VISIT_EVENTS = "visit_events"
OPEN_VISITS = "open_visits"
# Metadata key for the earliest event time accepted into state. It must live as long as the state;
# otherwise a duplicate of a hit already counted as late could be accepted and double-counted.
STATE_START_KEY = "visit_state_begins"

_HIT_COLUMNS = ("event_id", "event_date", *SESSION_INPUTS)
_LOADED_HIT_COLUMNS = (*_HIT_COLUMNS, "created_at")
_VISIT_COLUMNS = (*SESSION_KEY, *SESSION_AGGREGATES)
_SESSION_OPERATOR = "sessionWindowStateStoreSaveExec"
# Watermarks require a TIMESTAMP. A cast would use the session time zone, which may have DST shifts.
_EVENT_TIME_EXPR = "timestamp_seconds(CAST(event_timestamp - TIMESTAMP_NTZ '1970-01-01' AS decimal(18, 6)))"


def maintain_visits(
    stream: FileStream, settings: SourceSettings = DEFAULTS.sources
) -> DataFrame:
    """Maintain a table of visits with bounce flags. A late event may extend a visit or merge two.

    A polling stream emits an on-time visit once it closes. ``visit_lateness_hours`` controls that
    latency but never affects the result of a completed run.
    """
    warehouse = stream.warehouse
    if stream.last_batch(VISITS) is None:
        # With empty state, every hit is reprocessed, so the tables must be reset as well.
        for table in filter(warehouse.has, (VISITS, VISIT_EVENTS, OPEN_VISITS)):
            warehouse.drop(table)
        if (state_start := _get_state_start_time(stream, settings)) != warehouse.note(
            STATE_START_KEY
        ):
            warehouse.set_note(STATE_START_KEY, state_start)
    hits = stream.read(WEB_EVENTS).filter("session_id IS NOT NULL")
    tagged_df = _build_tagged_stream(hits, settings, warehouse.note(STATE_START_KEY))
    stream.accumulate(VISITS, tagged_df, partial(_process_batch, warehouse, settings))
    if (state_df := stream.state(VISITS, _SESSION_OPERATOR)) is not None:
        _show_open(
            warehouse, settings, state_df.drop("session_window").toDF(*_VISIT_COLUMNS)
        )
    return warehouse.read(VISITS)


def _get_state_start_time(stream: FileStream, settings: SourceSettings) -> str | None:
    """Return the backfill's end time minus twice the allowed lateness, or None if no backfill.

    On-time hits lag their load time by up to the lateness, and the watermark lags them by as much.
    """
    if stream.history_ends is None:
        return None
    return (
        stream.history_ends - 2 * timedelta(hours=settings.visit_lateness_hours)
    ).isoformat()


def _build_tagged_stream(
    hits: DataFrame, settings: SourceSettings, state_start: str | None
) -> DataFrame:
    lateness = f"{settings.visit_lateness_hours} hours"
    # Exclude far-future timestamps (clock skew), which would push the watermark past other hits.
    eligible_df = hits.filter(f"event_timestamp <= created_at + INTERVAL {lateness}")
    if state_start:
        eligible_df = eligible_df.filter(
            f"event_timestamp >= {literal(datetime.fromisoformat(state_start))}"
        )
    watermarked_df = project(
        eligible_df, *_HIT_COLUMNS, instant=_EVENT_TIME_EXPR
    ).withWatermark("instant", lateness)
    admitted_df = watermarked_df.dropDuplicates(["event_id", "instant"])
    visit_window = session_window("instant", f"{settings.visit_gap_minutes} minutes")
    agg_exprs = [F.expr(expr).alias(name) for name, expr in SESSION_AGGREGATES.items()]
    closed_df = admitted_df.groupBy(*SESSION_KEY, visit_window).agg(*agg_exprs)
    return (
        project(closed_df, *_VISIT_COLUMNS, part="'closed'")
        .unionByName(
            project(admitted_df, "event_id", part="'admitted'"),
            allowMissingColumns=True,
        )
        .unionByName(
            project(hits, *_LOADED_HIT_COLUMNS, part="'hit'"), allowMissingColumns=True
        )
    )


def _process_batch(
    warehouse: Warehouse, settings: SourceSettings, batch: DataFrame
) -> None:
    closed_df = batch.filter("part = 'closed'").select(*_VISIT_COLUMNS)
    late_df = sessions.build_visit_fragments(_late_hits(warehouse, batch), settings)
    changes_df = closed_df.unionByName(late_df)
    if (open_df := warehouse.find(OPEN_VISITS)) is not None:
        same_session = " AND ".join(
            f"shown.{name} = closed.{name}" for name in SESSION_KEY
        )
        starts_within = "shown.started_at BETWEEN closed.started_at AND closed.ended_at"
        join_args = closed_df.alias("closed"), F.expr(
            f"{same_session} AND {starts_within}"
        )
        changes_df = changes_df.unionByName(
            _negate_visit_metrics(open_df.alias("shown").join(*join_args, "left_semi"))
        )
        warehouse.replace(
            OPEN_VISITS, open_df.alias("shown").join(*join_args, "left_anti")
        )
    _merge_visit_changes(warehouse, settings, changes_df)


def _late_hits(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Record the batch's new hits as counted and return those not accepted into state."""
    hits = batch.filter("part = 'hit'").select(*_LOADED_HIT_COLUMNS)
    extent = DAILY_LAYOUT.measure(hits)
    if not extent.partitions:
        return hits
    new_df = events.filter_new_rows(warehouse, hits, extent, [VISIT_EVENTS])
    deduped_df = events.deduplicate_and_partition(warehouse, new_df, extent).select(
        *_HIT_COLUMNS
    )
    appended_df = warehouse.append(VISIT_EVENTS, deduped_df).read()
    # Staging gives Spark accurate size statistics, so it can broadcast a small set of IDs.
    admitted_df = warehouse.stage(batch.filter("part = 'admitted'").select("event_id"))
    return appended_df.join(admitted_df, "event_id", "left_anti")


def _show_open(
    warehouse: Warehouse, settings: SourceSettings, open_df: DataFrame
) -> None:
    """Provisionally write open visits to the table, updating only those that changed."""
    with warehouse.atomic():
        previous_df = warehouse.find(OPEN_VISITS)
        changes_df = current_df = warehouse.replace(OPEN_VISITS, open_df)
        if previous_df is not None:
            changes_df = current_df.subtract(previous_df).unionByName(
                _negate_visit_metrics(previous_df.subtract(current_df))
            )
        _merge_visit_changes(warehouse, settings, changes_df)


def _merge_visit_changes(
    warehouse: Warehouse, settings: SourceSettings, changes_df: DataFrame
) -> None:
    fragments_df = warehouse.stage(changes_df)
    affected_keys = BatchKeys(warehouse, fragments_df.select(*SESSION_KEY))
    if (existing_df := affected_keys.stored(VISITS)) is not None:
        fragments_df = fragments_df.unionByName(existing_df.drop("bounced"))
    affected_keys.rewrite(VISITS, sessions.merge_visits(fragments_df, settings))


def _negate_visit_metrics(visits: DataFrame) -> DataFrame:
    return assign(
        visits, event_count="-event_count", engagement_msec="-engagement_msec"
    )
