"""Point-in-time monthly snapshots of features and personas."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame

from readerbase.functions import literal
from readerbase.jobs.erasures import apply_erasures
from readerbase.modeling.runs import Run, get_approved_runs
from readerbase.modeling.scoring import Scorer
from readerbase.operators import web_totals
from readerbase.operators.feature_store import FEATURE_INPUTS, build_feature_store
from readerbase.operators.frames import assign
from readerbase.operators.versions import get_latest_records
from readerbase.session import run_concurrently
from readerbase.settings import DEFAULTS, Settings
from readerbase.sources.feeds import Feeds
from readerbase.sources.schemas import USER_ACCOUNTS, WEB_EVENTS
from readerbase.sources.scratch import ScratchSpace
from readerbase.sources.store_schema import FEATURE_SNAPSHOTS, MODEL_COLUMNS, MODEL_RUNS
from readerbase.sources.warehouse import Warehouse

# Number of snapshots built concurrently and committed in one transaction.
SNAPSHOTS_AT_ONCE = 4


def backfill_snapshots(
    feeds: Feeds,
    warehouse: Warehouse,
    first: date,
    last: date,
    settings: Settings = DEFAULTS,
    redo: bool = False,
) -> DataFrame:
    """Write a snapshot for each month start in the date range and return the range's snapshots.

    Features come from feed rows that arrived before the snapshot date, using ids as delivered, and
    are scored with the latest approved run started before that date. Months without such a run are
    skipped. Completed months are also skipped unless ``redo`` is set, so the backfill is resumable.
    Web events are read once for all months, and the live feature store is not modified.
    """
    table_name = FEATURE_SNAPSHOTS.name
    runs_df = warehouse.read(MODEL_RUNS.name)
    warehouse.create(FEATURE_SNAPSHOTS)
    completed = set(warehouse.note(table_name) or [])
    pending = [
        (day, run)
        for day in _month_starts(first, last)
        if redo or str(day) not in completed
        for run in get_approved_runs(
            runs_df.filter(f"started_at < {_midnight_literal(day)}"), 1
        )
    ]

    def write_snapshot(day_and_run: tuple[date, Run]) -> str:
        day, run = day_and_run
        features = _build_snapshot_features(
            feeds, warehouse, increments, replace(settings, as_of=day)
        )
        scorer = Scorer(warehouse.spark, run, replace(settings, as_of=day))
        scored = scorer.model_columns(features, beside=features.drop("user_id").columns)
        snapshot = assign(scored, run_id=f"{run.run_id}L", snapshot_date=literal(day))
        warehouse.overwrite(table_name, snapshot, [str(day)])
        return str(day)

    with ScratchSpace() as scratch:
        if pending:
            events = feeds.current(
                WEB_EVENTS, *FEATURE_INPUTS[WEB_EVENTS], "created_at"
            )
            monthly = scratch.keep(web_totals.monthly_activity(events))
            increments = scratch.keep(web_totals.monthly_increments(monthly))
        for start in range(0, len(pending), SNAPSHOTS_AT_ONCE):
            with warehouse.atomic():
                batch = pending[start : start + SNAPSHOTS_AT_ONCE]
                completed.update(
                    run_concurrently(warehouse.spark, write_snapshot, batch)
                )
                warehouse.set_note(table_name, sorted(completed))
    return warehouse.read(table_name).filter(
        f"snapshot_date BETWEEN {literal(first)} AND {literal(last)}"
    )


def _build_snapshot_features(
    feeds: Feeds, warehouse: Warehouse, increments: DataFrame, settings: Settings
) -> DataFrame:
    cutoff = _midnight_literal(settings.as_of)
    sources = {
        table: get_latest_records(
            feeds.raw(table).filter(f"{table.arrival} < {cutoff}"), table, columns
        )
        for table, columns in FEATURE_INPUTS.items()
        if table is not WEB_EVENTS
    }
    sources[USER_ACCOUNTS] = apply_erasures(
        warehouse, sources[USER_ACCOUNTS], USER_ACCOUNTS
    )
    web_profiles = web_totals.profiles_as_of(increments, settings.as_of)
    return build_feature_store(sources, settings, web_profiles).drop(*MODEL_COLUMNS)


def _month_starts(first: date, last: date) -> Iterator[date]:
    days = (first + timedelta(days=offset) for offset in range((last - first).days + 1))
    return (day for day in days if day.day == 1)


def _midnight_literal(day: date) -> str:
    return literal(datetime.combine(day, time()))
