"""Streaming jobs must match their batch equivalents, regardless of batching or failure point."""

import random
from dataclasses import replace
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from readerbase.jobs.identity import rebuild_bridge
from readerbase.operators import upsell
from readerbase.plans import render_sql
from readerbase.settings import UpsellSettings
from readerbase.sources.feeds import Feeds
from readerbase.sources.files import HadoopStorage
from readerbase.sources.schemas import (
    AFFILIATE_CLICKS,
    IDENTITY_BRIDGE,
    SUBSCRIPTIONS,
    USER_ACCOUNTS,
    WEB_EVENTS,
)
from readerbase.sources.store_schema import PRIOR_STORE
from readerbase.streaming import jobs
from readerbase.streaming.file_stream import BackfillStream, FileStream
from readerbase.streaming.offers import trigger_offers
from readerbase.streaming.validated import ingest_validated, get_row_statuses
from readerbase.streaming.visits import maintain_visits
from tests.support import (
    SimulatedCrash,
    make_arrow_table,
    assert_same_rows,
    make_df,
    may_datetime,
    read_feed,
    run_sql,
    stopped_at,
    values,
    write_feeds,
)

STREAM_CASES = [
    (jobs.ingest_events, WEB_EVENTS, "distinct_web_events"),
    (jobs.maintain_bridge, WEB_EVENTS, "build_identity_bridge"),
    (maintain_visits, WEB_EVENTS, "visit_bounces"),
    (jobs.maintain_commerce_features, AFFILIATE_CLICKS, "commerce_features"),
    (jobs.maintain_subscription_features, SUBSCRIPTIONS, "subscription_features"),
]


@pytest.fixture
def stream(warehouse, tmp_path):
    (tmp_path / "landing").mkdir()
    return FileStream(warehouse, str(tmp_path / "landing"))


def write_landing_file(stream, table, name, rows):
    pq.write_table(make_arrow_table(table, rows), f"{stream.folder}/{name}.parquet")


def run_with_shuffled_batches_and_crashes(stream, monkeypatch, job, table, rows):
    assert job(stream).isEmpty()
    random.Random(5).shuffle(rows)
    for batch_id in range(4):
        write_landing_file(stream, table, batch_id, rows[batch_id::4])
    stream = replace(stream, files_per_batch=1)
    original_create_text = HadoopStorage.create_text

    def commit_then_crash(*args):
        original_create_text(*args)
        raise SimulatedCrash

    # The first batch succeeds. The second crashes before its commit, then just after it on retry.
    with stopped_at(monkeypatch, HadoopStorage, "create_text", after_calls=1):
        with pytest.raises(StreamingQueryException):
            job(stream)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(HadoopStorage, "create_text", commit_then_crash)
        job(stream)
    return job(stream).collect()


@pytest.mark.parametrize(
    ("job", "table", "result"), STREAM_CASES, ids=[case[2] for case in STREAM_CASES]
)
def test_stream_matches_sql_after_shuffled_batches_and_crashes(
    stream, awkward_dir, monkeypatch, job, table, result
):
    rows = read_feed(awkward_dir, table)
    actual = run_with_shuffled_batches_and_crashes(
        stream, monkeypatch, job, table, rows
    )
    assert_same_rows(actual, run_sql(render_sql(result), awkward_dir)[1])


def test_offers_with_custom_settings_match_sql_after_shuffled_batches_and_crashes(
    spark, stream, awkward_dir, tmp_path, monkeypatch, at_scale
):
    tables = {
        t: read_feed(awkward_dir, t)
        for t in (PRIOR_STORE, USER_ACCOUNTS, SUBSCRIPTIONS)
    }
    events = read_feed(awkward_dir, WEB_EVENTS)
    events = [event | {"event_name": min(event["event_name"], "b")} for event in events]
    feeds = Feeds(spark, write_feeds(tmp_path / "feeds", tables | {WEB_EVENTS: events}))
    rebuild_bridge(stream.warehouse, feeds.raw(WEB_EVENTS))
    settings = UpsellSettings("loyalist", 0.4005, "b")
    prospects = upsell.select_prospects(*map(feeds.raw, tables), settings)
    job = partial(trigger_offers, prospects=prospects, settings=settings)
    actual = run_with_shuffled_batches_and_crashes(
        stream, monkeypatch, job, WEB_EVENTS, events
    )

    query = render_sql("stream_upsell_triggers").replace(
        "subscription_focused", "loyalist"
    )
    query = query.replace("0.40", "0.4005").replace("paywall_view", "b")
    assert_same_rows(actual, run_sql(query, feeds.folder)[1])
    including_subscribers = run_sql(query.replace("'active'", "'none'"), feeds.folder)[
        1
    ]
    assert 0 < len(actual) < len(including_subscribers)


def test_validated_stream_enforces_constraints_after_every_batch(spark, stream):
    stream.warehouse.replace(
        "user_accounts", make_df(spark, USER_ACCOUNTS, [{"user_id": "ann"}])
    )

    def make_version(subscription_id, day, customer_id, **overrides):
        ids = {"subscription_id": subscription_id, "billing_customer_id": customer_id}
        return {**ids, "user_id": "ann", "updated_at": may_datetime(day), **overrides}

    batches = [
        (
            [make_version("s2", 1, "x"), make_version("s1", 2, "x")],
            ["loaded", "conflicting"],
        ),
        (
            [
                make_version("s1", 8, "y", status="lost"),
                make_version("s1", 9, "y", user_id="nobody"),
            ]
            * 2,
            ["loaded", "invalid", "orphan", "conflicting"],
        ),
        (
            [
                make_version("s1", 3, "y"),
                make_version("s1", 1, "x"),
                make_version("s1", 2, "x"),
            ],
            ["superseded", "superseded", "loaded", "invalid", "orphan", "loaded"],
        ),
    ]
    for batch_id, (batch, expected_statuses) in enumerate(batches):
        write_landing_file(stream, SUBSCRIPTIONS, batch_id, batch)
        assert ingest_validated(
            stream, SUBSCRIPTIONS
        ).count() == expected_statuses.count("loaded")
        report = values(get_row_statuses(stream.warehouse, SUBSCRIPTIONS))
        assert [status for *_, status in report] == expected_statuses


def test_commerce_totals_are_recomputed_after_another_job_modifies_clicks(
    spark, stream
):
    for batch_id, expected_clicks in enumerate((1, 3)):
        write_landing_file(stream, AFFILIATE_CLICKS, batch_id, [{"user_id": "ann"}])
        assert values(
            jobs.maintain_commerce_features(stream), "total_affiliate_clicks"
        ) == [expected_clicks]
        external_clicks_df = make_df(spark, AFFILIATE_CLICKS, [{"user_id": "ann"}])
        stream.warehouse.append("affiliate_clicks", external_clicks_df)


def test_existing_bridge_keeps_device_owner_after_later_sign_in(spark, stream):
    existing_row = {
        "user_pseudo_id": "d",
        "user_id": "first",
        "first_seen_at": may_datetime(1),
    }
    stream.warehouse.replace(
        "identity_bridge", make_df(spark, IDENTITY_BRIDGE, [existing_row])
    )
    sign_in = {
        "user_pseudo_id": "d",
        "user_id": "a",
        "event_timestamp": may_datetime(9),
    }
    write_landing_file(stream, WEB_EVENTS, "later", [sign_in])
    bridge = values(
        jobs.maintain_bridge(stream), "user_id", "first_seen_at", "last_seen_at"
    )
    assert bridge == [("first", may_datetime(1), may_datetime(9))]


def test_stream_resumes_after_backfill(spark, stream):
    events = [
        {"event_id": f"e{day}", "created_at": may_datetime(day)}
        for day in (9, 1, 5, 12)
    ]
    feed_df = make_df(spark, WEB_EVENTS, events[:3])
    jobs.ingest_events(BackfillStream(stream.warehouse, stream.folder, feed=feed_df))
    batches = map(spark.read.parquet, stream.warehouse.folders("web_events"))
    assert [values(batch, "event_id") for batch in batches] == [["e1"], ["e5"], ["e9"]]
    write_landing_file(stream, WEB_EVENTS, "later", events[2:])
    assert values(jobs.ingest_events(stream), "event_id") == ["e1", "e12", "e5", "e9"]


def test_late_event_merges_two_visits(stream):
    def make_events(*timestamps):
        return [
            {"user_pseudo_id": "d", "session_id": "s", "event_timestamp": ts}
            for ts in timestamps
        ]

    write_landing_file(
        stream,
        WEB_EVENTS,
        "first",
        make_events(may_datetime(1, 9), may_datetime(1, 10)),
    )
    assert values(maintain_visits(stream), "bounced") == [True, True]
    write_landing_file(stream, WEB_EVENTS, "late", make_events(may_datetime(1, 9, 30)))
    columns = ("started_at", "ended_at", "event_count", "bounced")
    visits = values(maintain_visits(stream), *columns)
    assert visits == [(may_datetime(1, 9), may_datetime(1, 10), 3, False)]


def test_bridge_tracks_anonymous_events_and_prefers_earliest_sign_in(stream):
    seen_range = (may_datetime(1), may_datetime(9))
    steps = [
        (None, 1, []),
        ("bob", 9, [("bob", *seen_range)]),
        ("ann", 5, [("ann", *seen_range)]),
    ]
    for user_id, day, expected in steps:
        event = {
            "user_pseudo_id": "d",
            "user_id": user_id,
            "event_timestamp": may_datetime(day),
        }
        write_landing_file(stream, WEB_EVENTS, day, [event])
        bridge_df = jobs.maintain_bridge(stream)
        assert values(bridge_df, "user_id", "first_seen_at", "last_seen_at") == expected


def test_reassigned_subscription_is_removed_from_previous_user(stream):
    for user_id, day, expected_users in [
        ("ann", 2, ["ann"]),
        ("bob", 3, ["bob"]),
        ("cy", 1, ["bob"]),
    ]:
        version = {
            "subscription_id": "s",
            "user_id": user_id,
            "updated_at": may_datetime(day),
        }
        write_landing_file(stream, SUBSCRIPTIONS, day, [version])
        assert (
            values(jobs.maintain_subscription_features(stream), "user_id")
            == expected_users
        )
