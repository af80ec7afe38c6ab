"""Check monthly snapshots against point-in-time SQL, and persona spells against plain Python."""

from datetime import date, datetime
from itertools import groupby

import pytest

from readerbase.jobs import history, tenants
from readerbase.operators.timelines import persona_spells
from readerbase.plans import render_sql
from readerbase.sources.feeds import Feeds
from readerbase.sources.store_schema import MODEL_COLUMNS, MODEL_RUNS, PRIOR_STORE
from tests.support import (
    SimulatedCrash,
    assert_columns,
    assert_same_rows,
    read_feeds_before,
    read_feed,
    run_sql,
    stopped_at,
    values,
    write_feeds,
)


def reference_snapshot(data_dir, output_dir, cutoff):
    """Return the expected features as of the cutoff, and each reader's run ID and persona label."""
    as_of_dir = write_feeds(output_dir, read_feeds_before(data_dir, cutoff))
    query = render_sql("build_feature_store").replace("2026-06-01", str(cutoff.date()))
    columns, rows = run_sql(query, as_of_dir)
    features = [dict(zip(columns, row)) for row in rows]
    runs = [
        run for run in read_feed(data_dir, MODEL_RUNS) if run["started_at"] < cutoff
    ]
    # The rescore query rolls back to the approved run before the latest, so append a dummy run.
    runs.append(runs[0] | {"run_id": 2**62, "status": "approved"})
    store_dir = write_feeds(output_dir, {PRIOR_STORE: features, MODEL_RUNS: runs})
    _, rescored_rows = run_sql(render_sql("rescore_from_run"), store_dir)
    return features, [
        (user_id, run_id, label) for user_id, run_id, _, label, *_ in rescored_rows
    ]


def test_resumed_backfill_produces_point_in_time_monthly_snapshots(
    spark, warehouse, data_dir, tmp_path, monkeypatch
):
    feeds = Feeds(spark, data_dir)
    date_range = (date(2025, 11, 15), date(2026, 2, 1))
    tenants.adopt(warehouse, MODEL_RUNS, feeds.path(MODEL_RUNS))
    monkeypatch.setattr(history, "SNAPSHOTS_AT_ONCE", 2)
    with stopped_at(monkeypatch, history, "Scorer", after_calls=2), pytest.raises(
        SimulatedCrash
    ):
        history.backfill_snapshots(feeds, warehouse, *date_range)
    with stopped_at(monkeypatch, history, "Scorer", after_calls=2):
        history.backfill_snapshots(
            feeds, warehouse, date_range[0], date(2025, 12, 1), redo=True
        )
        snapshots_df = history.backfill_snapshots(feeds, warehouse, *date_range)
        before_first_run_df = history.backfill_snapshots(
            feeds, warehouse, *[date(2020, 1, 1)] * 2
        )
    assert before_first_run_df.isEmpty() and warehouse.tables() == [
        "feature_snapshots",
        "model_runs",
    ]

    feature_columns = [
        name for name in PRIOR_STORE.columns if name not in MODEL_COLUMNS
    ]
    for cutoff in (datetime(2025, 12, 1), datetime(2026, 1, 1), datetime(2026, 2, 1)):
        features, labels = reference_snapshot(
            data_dir, tmp_path / str(cutoff.month), cutoff
        )
        month_df = snapshots_df.filter(snapshots_df.snapshot_date == cutoff.date())
        assert_same_rows(
            values(month_df, *feature_columns),
            [[row[n] for n in feature_columns] for row in features],
        )
        assert_same_rows(values(month_df, "user_id", "run_id", "persona_label"), labels)


def test_persona_spells_span_missing_months_and_model_run_changes(spark):
    labels_by_user = {
        "steady": "aaaa",
        "returner": "ab-bba",
        "newcomer": "-----c",
        "restless": "abab",
    }
    rows, expected = [], []
    for user_id, series in labels_by_user.items():
        snapshots = [
            (date(2026, month, 1), label)
            for month, label in enumerate(series, 1)
            if label != "-"
        ]
        rows += [
            (user_id, day, label, day.month, day.month, 0, False)
            for day, label in snapshots
        ]
        spells = [
            (label, [day for day, _ in group])
            for label, group in groupby(snapshots, lambda x: x[1])
        ]
        padded = [(None, [None]), *spells, (None, [None])]
        for (previous_label, _), (label, days), (_, next_days) in zip(
            padded, spells, padded[2:]
        ):
            start_values = (days[0].month, days[0].month, 0, False)
            expected.append(
                (
                    user_id,
                    days[0],
                    next_days[0],
                    label,
                    previous_label,
                    len(days),
                    *start_values,
                )
            )
    schema = """user_id string, snapshot_date date, persona_label string, run_id bigint,
        total_sessions int, days_since_last_visit int, has_subscription boolean"""
    result_df = persona_spells(spark.createDataFrame(rows, schema))
    assert_columns("backfill_persona_history", result_df)
    assert_same_rows(result_df.collect(), expected)
