"""Tests for full loads, refreshes and erasure: stored results, crash recovery and idempotency."""

import re
from pathlib import Path

import pytest

from readerbase.jobs import erase, events, load, refresh
from readerbase.jobs.identity import update_bridge
from readerbase.operators import constraints
from readerbase.operators.identity import build_bridge
from readerbase.plans.trial import split_at_previous_run
from readerbase.session import run_concurrently
from readerbase.sources import schemas
from readerbase.sources.feeds import Feeds
from readerbase.sources.files import HadoopStorage
from readerbase.sources.schemas import FEEDS, SUBSCRIPTIONS, USER_ACCOUNTS, WEB_EVENTS
from readerbase.sources.store_schema import FEATURE_STORE
from readerbase.sources.warehouse import Warehouse
from tests.support import (
    SimulatedCrash,
    make_df,
    collect_by_key,
    may_datetime,
    stopped_at,
    values,
    write_feeds,
)

# All accounts and email addresses are synthetic test data.
SMALL_PUBLISHER_TABLES = {
    USER_ACCOUNTS: [
        {"user_id": "ann", "email": "shared@mail.example"},
        {"user_id": "bob", "email": "shared@mail.example"},
        {"user_id": "cy", "email": "c" * 255, "first_name": "c" * 101},
        {"user_id": "dee"},
    ],
    WEB_EVENTS: [
        {"event_id": "e1", "user_id": "ann", "user_pseudo_id": "phone"},
        {"event_id": "e2", "user_id": None, "user_pseudo_id": "phone"},
        {"event_id": "e3", "user_id": "bob", "user_pseudo_id": "laptop"},
        {
            "event_id": "e4",
            "user_id": "ann",
            "user_pseudo_id": "tv",
            "device_category": "tv",
        },
        {"event_id": "e5", "user_id": "dee", "user_pseudo_id": "tablet"},
    ],
    SUBSCRIPTIONS: [
        {"subscription_id": "s1", "user_id": "nobody", "billing_customer_id": "b"},
        {"subscription_id": "s2", "user_id": "ann", "billing_customer_id": "b"},
        {"subscription_id": "s3", "user_id": "dee", "billing_customer_id": "b"},
    ],
}


@pytest.fixture
def feeds(spark, tmp_path):
    return Feeds(spark, write_feeds(tmp_path / "feeds", SMALL_PUBLISHER_TABLES))


def collect_tables(warehouse):
    table_names = warehouse.tables()
    table_rows = run_concurrently(
        warehouse.spark, lambda name: values(warehouse.read(name)), table_names
    )
    return dict(zip(table_names, table_rows))


def test_load_quarantines_rejected_rows_with_reason(feeds, warehouse):
    load.load_sources(feeds, warehouse)

    def get_rejection_reasons(table):
        return dict(values(warehouse.read(table.quarantine), table.key, "reason"))

    assert get_rejection_reasons(USER_ACCOUNTS) == {
        "bob": "conflicting",
        "cy": "invalid",
    }
    assert get_rejection_reasons(WEB_EVENTS) == {"e3": "orphaned", "e4": "invalid"}
    assert get_rejection_reasons(SUBSCRIPTIONS) == {
        "s1": "orphaned",
        "s3": "conflicting",
    }
    violations = collect_by_key(warehouse.read("user_accounts_quarantine"))[
        "cy"
    ].broken_rules
    assert [rule[:2] for rule in violations] == [
        ("email", "width"),
        ("first_name", "width"),
    ]
    assert values(warehouse.read("identity_bridge"), "user_pseudo_id") == [
        "phone",
        "tablet",
    ]


def test_loaded_tables_satisfy_all_constraints(spark, awkward_dir, warehouse):
    load.load_sources(Feeds(spark, awkward_dir), warehouse)
    tables = {table: warehouse.read(table.name) for table in FEEDS}
    assert constraints.find_orphan_rows(tables, tables[USER_ACCOUNTS]).isEmpty()
    for table, df in tables.items():
        assert df.columns == table.columns
        assert constraints.split_valid(df, table)[1].isEmpty()
        assert constraints.find_duplicate_keys(df, table).isEmpty()


def test_failed_load_commits_nothing_and_retry_matches_clean_load(
    spark, feeds, warehouse, monkeypatch, tmp_path
):
    other_tenant_warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "courier")
    load.load_sources(feeds, other_tenant_warehouse)
    expected = collect_tables(other_tenant_warehouse)
    with stopped_at(monkeypatch, load, "rebuild_bridge"), pytest.raises(SimulatedCrash):
        load.load_sources(feeds, warehouse)
    assert warehouse.tables() == []
    load.load_sources(feeds, warehouse)
    assert (
        collect_tables(warehouse) == expected == collect_tables(other_tenant_warehouse)
    )


@pytest.mark.parametrize(
    ("keep_stored", "kept"), [(False, ["e1", "e9"]), (True, ["e1", "e2", "e5", "e9"])]
)
def test_load_optionally_retains_rows_missing_from_feed(
    spark, feeds, warehouse, tmp_path, keep_stored, kept
):
    load.load_sources(feeds, warehouse)
    later_tables = {
        USER_ACCOUNTS: [
            {
                "user_id": "ann",
                "email": "new@mail.example",
                "updated_at": may_datetime(9),
            }
        ],
        WEB_EVENTS: [
            {"event_id": "e1", "user_id": "ann"},
            {"event_id": "e9", "user_id": "ann"},
        ],
    }
    later_feeds = Feeds(spark, write_feeds(tmp_path / "later", later_tables))
    load.load_sources(later_feeds, warehouse, keep_stored=keep_stored)
    assert values(warehouse.read("web_events"), "event_id") == kept
    assert (
        collect_by_key(warehouse.read("user_accounts"))["ann"].email
        == "new@mail.example"
    )


def test_erasure_rewrites_only_partitions_containing_the_user(spark, feeds, warehouse):
    report = collect_by_key(load.load_sources(feeds, warehouse), "table_name")[
        "web_events"
    ]
    assert report[1:] == (5, 0, 1, 1, 0, 3)
    later_events = [
        {
            "event_id": f"e{day}",
            "user_id": user_id,
            "event_date": may_datetime(day).date(),
        }
        for day, user_id in [(6, "ann"), (7, "dee")]
    ]
    warehouse.append("web_events", make_df(spark, WEB_EVENTS, later_events))

    def get_active_folders():
        return {
            (name, folder)
            for name in warehouse.tables()
            for folder in warehouse.folders(name)
        }

    folders_before = get_active_folders()
    erase.erase_users(warehouse, spark.createDataFrame([("dee",)], "user_id string"))
    replaced_folders = folders_before - get_active_folders()
    partitions = [
        (name, re.sub(r"hash=\d+", "hash", Path(folder).name))
        for name, folder in replaced_folders
    ]
    assert sorted(partitions) == [
        ("device_sightings", "key_hash"),
        ("identity_bridge", "key_hash"),
        ("subscriptions_quarantine", "key_hash"),
        ("user_accounts", "key_hash"),
        ("web_events", "event_date=2026-05-01"),
        ("web_events", "event_date=2026-05-07"),
    ]
    purgeable_prefixes = tuple(warehouse.superseded_folders())
    assert all(folder.startswith(purgeable_prefixes) for _, folder in replaced_folders)
    assert not any(
        folder.startswith(purgeable_prefixes) for _, folder in get_active_folders()
    )
    users_by_event = dict(values(warehouse.read("web_events"), "event_id", "user_id"))
    assert users_by_event == {
        "e1": "ann",
        "e2": None,
        "e5": None,
        "e6": "ann",
        "e7": None,
    }


@pytest.mark.parametrize(
    ("table", "arrival"),
    [
        (USER_ACCOUNTS, "updated_at"),
        (SUBSCRIPTIONS, "created_at"),
        (schemas.PUSH_SUBSCRIBERS, "created_at"),
    ],
    ids=["accounts", "subscriptions", "push"],
)
def test_merges_are_atomic_and_idempotent(
    spark, awkward_dir, warehouse, monkeypatch, table, arrival
):
    feeds = Feeds(spark, awkward_dir)
    accounts_df = feeds.current(USER_ACCOUNTS)
    merge = {
        USER_ACCOUNTS: refresh.merge_accounts,
        SUBSCRIPTIONS: refresh.merge_subscriptions,
        schemas.PUSH_SUBSCRIBERS: lambda *args: refresh.merge_push_subscribers(
            *args, accounts_df
        ),
    }[table]
    old_df, new_df = split_at_previous_run(feeds.raw(table), arrival)
    merge(warehouse, old_df)
    after_first_merge = collect_tables(warehouse)
    with stopped_at(monkeypatch, HadoopStorage, "create_text"), pytest.raises(
        SimulatedCrash
    ):
        merge(warehouse, new_df)
    assert collect_tables(warehouse) == after_first_merge

    merge(warehouse, new_df)
    after_second_merge = collect_tables(warehouse)
    assert after_second_merge != after_first_merge
    for replayed_df in (new_df, old_df):
        merge(warehouse, replayed_df)
        assert collect_tables(warehouse) == after_second_merge


def test_snapshot_refresh_overwrites_table(spark, warehouse):
    accounts_df = make_df(
        spark, USER_ACCOUNTS, [{"user_id": "ann", "email": "Ann@mail.example"}]
    )
    for record_id in ("old", "new"):
        profile = {"record_id": record_id, "email": " ann@MAIL.example"}
        refresh.refresh_newsletter(
            warehouse, make_df(spark, schemas.NEWSLETTER, [profile]), accounts_df
        )
    stored_rows = values(
        warehouse.read("newsletter"), "record_id", "user_id", "resolution"
    )
    assert stored_rows == [("new", "ann", "stitched")]


def test_incremental_load_neither_drops_nor_duplicates_rows(
    spark, awkward_dir, warehouse, monkeypatch
):
    feed_df = Feeds(spark, awkward_dir).raw(WEB_EVENTS)
    high_water_mark_key = events.high_water_mark(WEB_EVENTS)
    refresh.load_new_events(warehouse, WEB_EVENTS, split_at_previous_run(feed_df)[0])
    initial_folders = warehouse.folders("web_events")
    with stopped_at(monkeypatch, Warehouse, "set_note"), pytest.raises(SimulatedCrash):
        refresh.load_new_events(warehouse, WEB_EVENTS, feed_df)
    assert warehouse.note(high_water_mark_key) == "2026-05-24T23:59:59.999999"

    refresh.load_new_events(warehouse, WEB_EVENTS, feed_df)
    replay_report_df = refresh.load_new_events(warehouse, WEB_EVENTS, feed_df)
    assert (
        sum(values(replay_report_df, "rows_added")) == 0
        and warehouse.note(high_water_mark_key) == "2026-06-03T00:00:00"
    )
    assert values(warehouse.read("web_events")) == values(feed_df.distinct())
    assert set(warehouse.folders("web_events")) > set(initial_folders)


def test_bridge_update_preserves_device_owner_and_is_idempotent(spark, warehouse):
    def make_sign_in_df(user_id, day):
        event = {
            "user_id": user_id,
            "user_pseudo_id": "d",
            "event_timestamp": may_datetime(day),
        }
        return make_df(spark, WEB_EVENTS, [event])

    update_bridge(warehouse, make_sign_in_df("bob", 10))
    for action in ("widened", "unchanged"):
        bridge_df = update_bridge(warehouse, make_sign_in_df("ann", 2))
        actual = values(bridge_df, "user_id", "first_seen_at", "last_seen_at", "action")
        assert actual == [("bob", may_datetime(2), may_datetime(10), action)]


def test_refresh_sources_is_idempotent(spark, awkward_dir, warehouse):
    feeds = Feeds(spark, awkward_dir)
    refresh.refresh_sources(feeds, warehouse)
    after_first_refresh = collect_tables(warehouse)
    refresh.refresh_sources(feeds, warehouse)
    assert collect_tables(warehouse) == after_first_refresh
    assert all(
        len(after_first_refresh[table.name]) == feeds.current(table).count()
        for table in FEEDS
    )
    assert after_first_refresh["identity_bridge"] == values(
        build_bridge(feeds.raw(WEB_EVENTS))
    )


def test_erasure_is_atomic_and_covers_quarantine_tables(
    spark, feeds, warehouse, monkeypatch
):
    load.load_sources(feeds, warehouse)
    warehouse.replace(
        "feature_store", make_df(spark, FEATURE_STORE, [{"user_id": "ann"}])
    )
    tables_before = collect_tables(warehouse)
    user_ids_df = spark.createDataFrame(
        [("ann",), ("ann",), (None,), ("stranger",)], "user_id string"
    )

    def find_tables_containing_ann():
        return [
            name
            for name, rows in collect_tables(warehouse).items()
            if any("ann" in r for r in rows)
        ]

    with stopped_at(monkeypatch, erase, "revise", after_calls=5), pytest.raises(
        SimulatedCrash
    ):
        erase.erase_users(warehouse, user_ids_df)
    assert collect_tables(warehouse) == tables_before

    report = collect_by_key(erase.erase_users(warehouse, user_ids_df), "table_name")
    assert report["web_events"][1:] == (3, 0, 1, 3, 1)
    assert report["subscriptions"][1:] == (1, 1, 0, 0, 0)
    assert find_tables_containing_ann() == ["erased_users", "feature_store"]

    purge_report_df = erase.erase_users(warehouse, user_ids_df, purge=["feature_store"])
    assert values(
        purge_report_df.filter("rows_deleted + rows_nulled > 0"), "table_name"
    ) == ["feature_store"]
    assert find_tables_containing_ann() == ["erased_users"]
