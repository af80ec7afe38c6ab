"""Tests for sessionizing visits in Spark's state store and merging late events into them."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from readerbase.jobs.events import reset_landed_tables
from readerbase.sources.schemas import WEB_EVENTS
from readerbase.streaming import visits
from readerbase.streaming.file_stream import BackfillStream, FileStream
from tests.support import (
    make_arrow_table,
    make_df,
    may_datetime,
    session_options,
    values,
)

VISIT_COLUMNS = ("session_id", "started_at", "ended_at", "event_count", "bounced")


@pytest.fixture
def deliver(warehouse, tmp_path):
    """Land (session, timestamp) events and run the job. Identical pairs share an event ID."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def land_and_run(*events):
        common_fields = {
            "user_pseudo_id": "d",
            "engagement_time_msec": 7,
            "created_at": may_datetime(20),
        }
        rows = [
            {
                "event_id": f"{session_id}/{ts}",
                "session_id": session_id,
                "event_timestamp": ts,
            }
            | {"event_date": ts.date(), **common_fields}
            for session_id, ts in events
        ]
        file_name = f"{len([*landing_dir.iterdir()])}.parquet"
        pq.write_table(make_arrow_table(WEB_EVENTS, rows), landing_dir / file_name)
        return values(
            visits.maintain_visits(FileStream(warehouse, str(landing_dir))),
            *VISIT_COLUMNS,
        )

    return land_and_run


def get_open_visits(warehouse):
    return values(warehouse.read(visits.OPEN_VISITS), "session_id", "event_count")


def test_on_time_visit_is_written_when_watermark_closes_it(deliver, monkeypatch):
    monkeypatch.setattr(visits, "_show_open", lambda *_: None)
    assert (
        deliver(
            ("a", may_datetime(1, 9)),
            ("a", may_datetime(1, 9, 30)),
            ("a", may_datetime(1, 9)),
        )
        == []
    )
    assert deliver(("b", may_datetime(3))) == [
        ("a", may_datetime(1, 9), may_datetime(1, 9, 30), 2, False)
    ]


def test_open_visit_merges_new_and_late_events_without_double_counting(
    deliver, warehouse
):
    other_visit = ("b", may_datetime(2, 9), may_datetime(2, 9), 1, True)
    assert deliver(("a", may_datetime(1, 9, 10)), ("b", may_datetime(2, 9)))[0][3:] == (
        1,
        True,
    )

    # The watermark is at 09:00, so the first of these events is too late for the state store.
    extended_visit = ("a", may_datetime(1, 8, 50), may_datetime(1, 9, 20), 3, False)
    assert deliver(("a", may_datetime(1, 8, 50)), ("a", may_datetime(1, 9, 20))) == [
        extended_visit,
        other_visit,
    ]
    assert get_open_visits(warehouse) == [("a", 2), ("b", 1)]

    duplicates = ("a", may_datetime(1, 8, 50)), ("a", may_datetime(1, 9, 20))
    assert deliver(*duplicates, ("c", may_datetime(9)))[:2] == [
        extended_visit,
        other_visit,
    ]
    assert get_open_visits(warehouse) == [("c", 1)]
    assert deliver(*duplicates)[:2] == [extended_visit, other_visit]
    engagement = values(warehouse.read(visits.VISITS), "session_id", "engagement_msec")
    assert engagement == [("a", 21), ("b", 7), ("c", 7)]


def test_clock_skew_and_dst_do_not_affect_other_visits(spark, deliver, warehouse):
    # In New York, the daylight saving transition skips the hour between these two events.
    dst_events = [
        ("a", datetime(2026, 3, 8, 1, 50)),
        ("a", datetime(2026, 3, 8, 3, 10)),
    ]
    outlier_events = [("past", datetime(1969, 1, 1)), ("future", datetime(2099, 1, 1))]
    with session_options(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert deliver(*dst_events, *outlier_events) == sorted(
            (s, ts, ts, 1, True) for s, ts in dst_events + outlier_events
        )
    assert get_open_visits(warehouse) == [("a", 1), ("a", 1)]


def test_reloaded_files_are_not_double_counted(deliver, warehouse):
    deliver(("a", may_datetime(1, 9)))
    reset_landed_tables(warehouse, [WEB_EVENTS])
    assert deliver(("a", may_datetime(1, 9, 5))) == [
        ("a", may_datetime(1, 9), may_datetime(1, 9, 5), 2, False)
    ]


def test_backfill_excludes_old_events_and_their_duplicates_from_state(
    spark, deliver, warehouse, tmp_path, monkeypatch
):
    def spy_late_hits(warehouse, batch_df):
        admitted_ids.extend(values(batch_df.filter("part = 'admitted'"), "event_id"))
        return original_late_hits(warehouse, batch_df)

    admitted_ids = []
    original_late_hits = visits._late_hits
    monkeypatch.setattr(visits, "_late_hits", spy_late_hits)
    # The state cutoff is two days before the last load, which falls in the middle of this visit.
    old_ts = may_datetime(17, 23, 50)
    recent_ts = may_datetime(18, 0, 10)
    common_fields = {
        "user_pseudo_id": "d",
        "engagement_time_msec": 7,
        "created_at": may_datetime(20),
    }
    rows = [
        {
            "event_id": f"a/{ts}",
            "session_id": "a",
            "event_timestamp": ts,
            "event_date": ts.date(),
        }
        | common_fields
        for ts in (old_ts, recent_ts)
    ]
    feed_df = make_df(spark, WEB_EVENTS, rows)
    visits_df = visits.maintain_visits(
        BackfillStream(warehouse, str(tmp_path / "landing"), feed=feed_df)
    )
    assert values(visits_df, *VISIT_COLUMNS) == [("a", old_ts, recent_ts, 2, False)]
    assert deliver(("a", old_ts), ("a", recent_ts)) == [
        ("a", old_ts, recent_ts, 2, False)
    ]
    assert admitted_ids == [f"a/{recent_ts}"]
