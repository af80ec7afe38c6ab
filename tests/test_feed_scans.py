"""Jobs scan an event feed a bounded number of times, whatever it contains. All data is synthetic."""

import pytest

from readerbase.jobs import erase, events, features, load
from readerbase.operators.constraints import with_rejection_reason
from readerbase.plans import features as feature_plans
from readerbase.sources import layout
from readerbase.sources.feeds import Feeds
from readerbase.sources.schemas import SOCIAL_EVENTS, USER_ACCOUNTS, WEB_EVENTS
from readerbase.sources.warehouse import Warehouse
from tests.plans import get_scan_columns, recorded_actions
from tests.support import make_df, may_datetime, values, write_feeds
from tests.test_large_batches import make_daily_events

FEED_PATH_SUFFIX = "/web_events.parquet"
HIGH_WATER_MARK_KEY = events.high_water_mark(WEB_EVENTS)
ON_TIME_EVENTS = make_daily_events(1, 2, 3)
LATE_EVENT = ON_TIME_EVENTS[0] | {
    "event_id": "late",
    "user_id": None,
    "created_at": may_datetime(9),
}
ACCEPTED_EVENTS = [
    *ON_TIME_EVENTS,
    LATE_EVENT,
    ON_TIME_EVENTS[3] | {"page_path": "/same-id-other-page"},
]
REJECTED_EVENTS = [
    ON_TIME_EVENTS[0] | {"event_id": None},
    ON_TIME_EVENTS[0]
    | {"event_id": "no day", "event_date": None, "created_at": may_datetime(12)},
    ON_TIME_EVENTS[0] | {"event_id": "no load time", "created_at": None},
    ON_TIME_EVENTS[5] | {"user_id": "nobody"},
]
DELIVERED_EVENTS = [
    *ACCEPTED_EVENTS,
    *REJECTED_EVENTS,
    ON_TIME_EVENTS[7],
    LATE_EVENT,
    REJECTED_EVENTS[0],
]


@pytest.fixture
def feeds(spark, tmp_path):
    tables = {USER_ACCOUNTS: [{"user_id": "ann"}], WEB_EVENTS: DELIVERED_EVENTS}
    return Feeds(spark, write_feeds(tmp_path / "feeds", tables))


@pytest.fixture
def large_feed(monkeypatch):
    """Lower the size thresholds so a few dozen events take the large-feed code path."""
    monkeypatch.setattr(events, "LARGE_FEED_BYTES", 0)
    monkeypatch.setattr(layout, "LARGE_BATCH", 50)
    monkeypatch.setattr(layout, "MIN_ROWS_PER_FILE", 5)


def assert_loaded(warehouse, rejected_events=REJECTED_EVENTS):
    for name, rows in {
        WEB_EVENTS.name: ACCEPTED_EVENTS,
        WEB_EVENTS.quarantine: rejected_events,
    }.items():
        expected_df = make_df(warehouse.spark, WEB_EVENTS, rows)
        assert values(warehouse.read(name), *WEB_EVENTS.columns) == values(expected_df)
    assert warehouse.note(HIGH_WATER_MARK_KEY) == may_datetime(12).isoformat()
    assert warehouse.note(events.high_water_mark(SOCIAL_EVENTS)) is None


def test_full_load_computes_feed_extent_in_one_scan(
    spark, feeds, warehouse, monkeypatch, large_feed
):
    with recorded_actions(monkeypatch, spark) as actions:
        load.reload_tables(feeds, warehouse)
    assert_loaded(warehouse)
    pruned_scans = [
        columns
        for columns in get_scan_columns(actions, FEED_PATH_SUFFIX)
        if "page_path" not in columns
    ]
    assert pruned_scans == [
        {"event_id"},
        {"event_id", "event_date", "created_at"},
        {"user_id"},
    ]


@pytest.mark.parametrize(("rows_per_sort", "passes"), [(100, 1), (40, 2)])
def test_single_scan_finds_rejected_late_and_duplicate_events(
    spark, feeds, warehouse, monkeypatch, large_feed, rows_per_sort, passes
):
    monkeypatch.setattr(layout, "ROWS_PER_SORT", rows_per_sort)
    with recorded_actions(monkeypatch, spark) as actions:
        load.reload_tables(feeds, warehouse, truncate=True)
    assert_loaded(warehouse)
    assert (
        sum(
            "page_path" in columns
            for columns in get_scan_columns(actions, FEED_PATH_SUFFIX)
        )
        == 1 + passes
    )


@pytest.mark.parametrize(
    "rows", [[], ON_TIME_EVENTS + ON_TIME_EVENTS[:20], ON_TIME_EVENTS * 2]
)
def test_empty_or_heavily_duplicated_feed_is_not_staged(
    spark, warehouse, large_feed, rows
):
    feed_df = make_df(spark, WEB_EVENTS, rows).coalesce(1)
    extent = events.compute_feed_extent(warehouse, WEB_EVENTS, feed_df, "created_at")
    assert (
        events.stage_rejects_and_outliers(
            warehouse, with_rejection_reason(feed_df, WEB_EVENTS), extent
        )
        is None
    )
    assert values(
        events.deduplicate_and_partition(warehouse, feed_df, extent)
    ) == values(feed_df.distinct())


def test_feed_extent_ignores_duplicates_spread_across_partitions(
    spark, warehouse, large_feed
):
    duplicates_df = make_df(spark, WEB_EVENTS, ON_TIME_EVENTS[::20] * 20).repartition(
        20
    )
    feed_df = (
        make_df(spark, WEB_EVENTS, ON_TIME_EVENTS)
        .coalesce(1)
        .unionByName(duplicates_df)
    )
    extent = events.compute_feed_extent(warehouse, WEB_EVENTS, feed_df, "created_at")
    assert (extent.size, extent.newest) == (120, may_datetime(4))
    assert [len(write_pass) for write_pass in extent.passes] == [3]


def test_events_shuffled_by_join_are_written_as_one_file_per_day(
    feeds, warehouse, large_feed, at_scale
):
    anonymous_events = [event | {"user_id": None} for event in ON_TIME_EVENTS]
    write_feeds(feeds.folder, {WEB_EVENTS: [*anonymous_events, *REJECTED_EVENTS]})
    load.reload_tables(feeds, warehouse)
    stored_df = warehouse.read(WEB_EVENTS.name)
    assert stored_df.count() == len(ON_TIME_EVENTS) and len(stored_df.inputFiles()) == 3


def test_replayed_delivery_scans_stored_keys_once(spark, feeds, warehouse, monkeypatch):
    load.reload_tables(feeds, warehouse)
    with recorded_actions(monkeypatch, spark) as actions:
        load.load_increment(feeds, warehouse)
    # A null join key never matches, so that event is quarantined again.
    assert_loaded(warehouse, [*REJECTED_EVENTS, REJECTED_EVENTS[0]])
    assert len(get_scan_columns(actions, FEED_PATH_SUFFIX)) == 2
    assert len(get_scan_columns(actions, "-web_events")) == 1


def test_high_water_mark_includes_erased_feed_rows_but_not_landed_rows(
    spark, feeds, warehouse
):
    landed_df = make_df(
        spark, WEB_EVENTS, [{"event_id": "landed", "created_at": may_datetime(30)}]
    )
    events.store_landed(warehouse, WEB_EVENTS, landed_df)
    erase.erase_users(warehouse, spark.sql("SELECT 'ann' AS user_id"))
    load.reload_tables(feeds, warehouse)
    assert values(warehouse.read(WEB_EVENTS.name), "event_id") == ["landed", "late"]
    assert warehouse.note(HIGH_WATER_MARK_KEY) == may_datetime(12).isoformat()


def test_each_weekly_delivery_scans_the_feed_once(spark, feeds, monkeypatch):
    with recorded_actions(monkeypatch, spark) as actions:
        change_log_df = feature_plans.update_web_features(spark, feeds.folder)
    # The history is not staged, so it is scanned twice: once to count it and once to write it.
    assert len(get_scan_columns(actions, FEED_PATH_SUFFIX)) == 2 + len(
        feature_plans.DELIVERY_STARTS
    )
    assert values(change_log_df, "delivery", "user_id", "events_added") == [
        (0, "ann", 42),
        (0, "nobody", 1),
        (1, "ann", 21),
        (2, "ann", 1),
        (5, "ann", 1),
    ]


def test_staged_and_unstaged_deliveries_produce_same_tables(spark, feeds, warehouse):
    feed_df = feeds.raw(WEB_EVENTS)
    unstaged_warehouse = Warehouse.scratch(spark)
    for batch_df in (feed_df.filter("false"), feed_df, feed_df):
        features.apply_web_delivery(warehouse, batch_df, is_slice=True)
        features.apply_web_delivery(unstaged_warehouse, batch_df)
    for name in (WEB_EVENTS.name, "identity_bridge", "web_feature_changes"):
        assert values(warehouse.read(name)) == values(unstaged_warehouse.read(name))
