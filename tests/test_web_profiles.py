"""Incrementally updated web features must match a full recompute. All reader data is synthetic."""

from dataclasses import replace

import pytest

from readerbase.jobs import erase, features, load, tenants, web_profiles
from readerbase.jobs.weekly import WeeklyRun
from readerbase.operators.features import web_profile
from readerbase.operators.identity import stitch_events
from readerbase.plans.trial import WeeklyDelivery
from readerbase.settings import Settings
from readerbase.sources.feeds import Feeds
from readerbase.sources.files import HadoopStorage
from readerbase.sources.schemas import USER_ACCOUNTS, WEB_EVENTS
from tests.plans import get_metric, recorded_writes, find_table_scans
from tests.support import (
    SimulatedCrash,
    make_df,
    may_datetime,
    stopped_at,
    values,
    write_feeds,
)
from tests.test_job_sequences import make_event

LOG_COLUMNS = (
    "events_added",
    "events_claimed",
    "events_lost",
    "total_sessions",
    "bounce_rate",
)
ACCOUNTS = [{"user_id": user} for user in ("ann", "bob", "cy")]


def recompute_web_profiles(warehouse):
    events = warehouse.read("web_events")
    bridge = warehouse.read("identity_bridge")
    return values(web_profile(stitch_events(events, bridge)))


def test_device_history_is_reattributed_despite_crash_and_replay(
    spark, warehouse, monkeypatch
):
    deliveries = [
        [
            make_event(
                "shared session", None, "phone", 5, session_id="s1", is_bounce=True
            ),
            make_event("last visit", None, "phone", 20, session_id="s2"),
            make_event("elsewhere", "ann", "laptop", 5, session_id="s1"),
        ],
        [make_event("first sign-in", "ann", "phone", 9)],
        [make_event("earlier sign-in", "bob", "phone", 2, event_name="login")] * 2,
    ]
    first_df, second_df, third_df = (
        make_df(spark, WEB_EVENTS, events) for events in deliveries
    )
    features.apply_web_delivery(warehouse, first_df)
    with stopped_at(monkeypatch, HadoopStorage, "create_text"), pytest.raises(
        SimulatedCrash
    ):
        features.apply_web_delivery(warehouse, second_df)
    for batch_df in (second_df, third_df, first_df):
        features.apply_web_delivery(warehouse, batch_df)
    change_log_df = warehouse.read(web_profiles.CHANGE_LOG)
    assert values(
        change_log_df,
        "delivery",
        "user_id",
        *LOG_COLUMNS,
        "active_days",
        "last_event_date",
    ) == [
        (0, "ann", 1, 0, 0, 1, 0, 1, may_datetime(5).date()),
        (1, "ann", 1, 2, 0, 2, 0.5, 3, may_datetime(20).date()),
        (2, "ann", 0, 0, 2, 1, 0, 2, may_datetime(9).date()),
        (2, "bob", 1, 2, 0, 2, 0.5, 3, may_datetime(20).date()),
    ]


def test_incremental_run_scans_only_affected_partitions(
    spark, warehouse, tmp_path, monkeypatch
):
    events = [
        make_event(f"visit {day}", None, "phone", day, session_id=str(day))
        for day in range(1, 21)
    ]
    events += [
        make_event("ann's", "ann", "phone", 10),
        make_event("late", "bob", "phone", 3, created_at=may_datetime(27)),
    ]
    feed_dir = write_feeds(tmp_path, {USER_ACCOUNTS: ACCOUNTS, WEB_EVENTS: events})
    settings = Settings.from_toml("[sources]\nincremental = true")
    first_delivery = WeeklyDelivery(spark, feed_dir, latest=False)
    WeeklyRun(
        first_delivery, warehouse, replace(settings, as_of=may_datetime(25).date())
    ).advance("build_features")
    with warehouse.atomic(), recorded_writes(monkeypatch, spark) as writes:
        WeeklyRun(replace(first_delivery, latest=True), warehouse, settings).advance(
            "build_features"
        )
        # One scan checks the late event's partition for duplicates; the others read the event back.
        assert (
            max(
                get_metric(scan, "numFiles")
                for scan in find_table_scans(writes, "web_events")
            )
            == 1
        )
    sessions = dict(
        values(warehouse.read("feature_store"), "user_id", "total_sessions")
    )
    assert sessions == {"ann": 0, "bob": 20, "cy": 0}


def test_withdrawals_and_erasures_apply_incrementally_and_reload_recomputes(
    spark, warehouse, tmp_path, at_scale
):
    events = [
        make_event("ann's", "ann", "phone", 1, session_id="s"),
        make_event("guest's", "bob", "phone", 2, session_id="s", is_bounce=True),
        make_event("signed out", None, "phone", 3, session_id="t"),
        make_event("cy's", "cy", "laptop", 1, session_id="s"),
        make_event("on cy's laptop", "bob", "laptop", 4, session_id="u"),
    ]
    accounts = [
        *ACCOUNTS,
        {"user_id": "ann", "email": "a" * 255, "updated_at": may_datetime(26)},
    ]
    feed_dir = write_feeds(tmp_path, {USER_ACCOUNTS: accounts, WEB_EVENTS: events})
    bob_df = spark.createDataFrame([("bob",)], "user_id string")
    steps = [
        (
            lambda: load.load_increment(
                WeeklyDelivery(spark, feed_dir, latest=False), warehouse
            ),
            0,
        ),
        (
            lambda: load.load_increment(
                WeeklyDelivery(spark, feed_dir, latest=True), warehouse
            ),
            0,
        ),
        (
            lambda: (
                erase.erase_users(warehouse, bob_df),
                tenants.compact(warehouse, "web_events"),
            ),
            0,
        ),
        (lambda: load.reload_tables(Feeds(spark, feed_dir), warehouse), 3),
    ]
    pageviews = []
    for job, expected_first_delivery in steps:
        job()
        profiles_df = web_profiles.update_profiles(warehouse)
        assert values(profiles_df) == recompute_web_profiles(warehouse)
        assert (
            min(values(warehouse.read(web_profiles.CHANGE_LOG), "delivery"))
            == expected_first_delivery
        )
        pageviews.append(dict(values(profiles_df, "user_id", "total_pageviews")))
    assert pageviews == [
        {"ann": 2, "bob": 2, "cy": 1},
        {"bob": 3, "cy": 1},
        {"cy": 2},
        {"cy": 2},
    ]
