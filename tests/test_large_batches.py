"""Large batches and replays produce the same rows as small batches, with minimal shuffling."""

from datetime import date, timedelta

import pytest

from readerbase.jobs import erase, events, features, merges, screening
from readerbase.operators import joins
from readerbase.operators.features import web_profile
from readerbase.operators.frames import estimated_bytes
from readerbase.sources import layout
from readerbase.sources.schemas import USER_ACCOUNTS, WEB_EVENTS
from readerbase.streaming import jobs, validated
from readerbase.streaming.file_stream import BackfillStream
from tests.plans import find_executed_nodes, get_metric, recorded_writes
from tests.support import make_df, may_datetime, values


@pytest.fixture
def all_large(monkeypatch):
    """Lower the size thresholds so a few dozen rows take the large-batch code paths."""
    monkeypatch.setattr(layout, "LARGE_BATCH", 1)
    monkeypatch.setattr(layout, "MIN_ROWS_PER_FILE", 5)
    monkeypatch.setattr(layout, "ROWS_PER_SORT", 40)
    monkeypatch.setattr(joins, "FEW_KEYS_BYTES", -1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 20)
    monkeypatch.setattr(joins, "MAX_PUSHED_VALUES", 10)


def moved(df, column):
    """Return the number of rows shuffled by exchanges whose schema includes the column."""
    exchanges = (
        node
        for node in find_executed_nodes(df, "Exchange")
        if column in node.schema().toDDL()
    )
    return sum(get_metric(node, "shuffleRecordsWritten") for node in exchanges)


def make_daily_events(*days, size=20):
    """Build `size` synthetic events per day for one reader, each loaded the following day."""
    return [
        {"event_id": f"{day}/{index}", "user_id": "ann", "user_pseudo_id": "phone"}
        | {
            "event_name": "view",
            "event_date": may_datetime(day).date(),
            "created_at": may_datetime(day + 1),
        }
        for day in days
        for index in range(size)
    ]


@pytest.mark.parametrize("colliding", [False, True])
@pytest.mark.parametrize(("first", "end"), [(95, 110), (95, 200), (0, 105), (50, 150)])
def test_anti_join_drops_only_existing_keys(
    spark, warehouse, monkeypatch, at_scale, all_large, first, end, colliding
):
    if colliding:
        monkeypatch.setattr(
            joins, "fingerprint", lambda key: f"pmod(xxhash64({key}), 3)"
        )
    batch_df = spark.range(first, end + 1, 1, 2).selectExpr(
        f"nullif(id, {end}) AS key", "-id AS body"
    )
    existing_keys_df = spark.range(0, 100, 1, 2).toDF("key")
    new_df = joins.anti_join_keys(
        batch_df, end + 1 - first, existing_keys_df, warehouse.stage
    )
    assert (
        sorted(values(new_df, "body")) == list(range(-end, -99))
        and moved(new_df, "body") == 0
    )


def test_daily_partitioning_shuffles_only_duplicates_and_late_events(
    spark, warehouse, all_large
):
    on_time_events = make_daily_events(1, 2, 3)
    outliers = [
        on_time_events[0] | {"event_id": "late", "created_at": may_datetime(9)},
        {"event_date": None},
    ]
    batch_df = warehouse.stage(
        make_df(
            spark, WEB_EVENTS, [*on_time_events, *outliers, on_time_events[7]]
        ).coalesce(1)
    )
    partitioned_df = events.deduplicate_and_partition(
        warehouse, batch_df, layout.DAILY_LAYOUT.measure(batch_df)
    )
    assert moved(partitioned_df, "page_path") == 4
    assert values(partitioned_df) == values(batch_df.distinct())


def test_unclustered_events_are_written_as_one_file_per_day(
    spark, warehouse, all_large
):
    batch_df = make_df(spark, WEB_EVENTS, make_daily_events(1, 2)).repartition(8)
    partitioned_df = events.deduplicate_and_partition(
        warehouse, batch_df, layout.DAILY_LAYOUT.measure(batch_df)
    )
    stored_df = warehouse.replace("web_events", partitioned_df)
    assert stored_df.count() == 40 and len(stored_df.inputFiles()) == 2


def test_replayed_change_feed_rewrites_no_partitions(spark, warehouse):
    versions = [
        {"user_id": f"u{n}", "updated_at": may_datetime(day)}
        for n in range(9)
        for day in (1, 2)
    ]
    feed_df = make_df(spark, USER_ACCOUNTS, [*versions, {"email": None}])
    screening.validate_and_replace(warehouse, USER_ACCOUNTS, feed_df)
    folders_before = [*map(warehouse.folders, warehouse.tables())]
    screening.validate_and_merge(warehouse, USER_ACCOUNTS, feed_df)
    assert [*map(warehouse.folders, warehouse.tables())] == folders_before


def test_audit_of_multi_scan_erasure_reads_each_table_version_once(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(merges, "BYTES_PER_TASK", 1)
    warehouse.replace(
        "web_events", make_df(spark, WEB_EVENTS, make_daily_events(1, 2, 3)).coalesce(1)
    )
    snapshots = {(stage, "web"): warehouse.read("web_events") for stage in ("a", "b")}
    erased_users_df = spark.sql("SELECT 'ann' AS user_id")
    erase.erase_users(warehouse, erased_users_df)
    snapshots["c", "web"] = warehouse.read("web_events")
    report_df = erase.audit_erasure(
        snapshots | {("d", "none"): erased_users_df.limit(0)}, erased_users_df
    )
    assert len(find_executed_nodes(report_df, "Scan parquet")) == 2
    expected_counts = [(60, 1, 0, 60), (60, 1, 0, 60), (60, 0, 60, 0), (0, 0, 0, 0)]
    assert [row[2:] for row in values(report_df)] == expected_counts


def test_stored_and_staged_ids_are_compressed(spark, warehouse):
    ids_df = spark.range(0, 20_000, 1, 1).selectExpr("md5(string(id)) AS event_id")
    for write in (warehouse.stage, lambda df: warehouse.replace("log", df)):
        assert estimated_bytes(write(ids_df)) < 0.7 * 32 * 20_000


def test_large_validated_batch_is_written_once_without_shuffle(
    spark, warehouse, monkeypatch, all_large
):
    warehouse.replace(
        "user_accounts", make_df(spark, USER_ACCOUNTS, [{"user_id": "ann"}])
    )
    warehouse.replace(
        "web_events", make_df(spark, WEB_EVENTS, make_daily_events(1, size=3))
    )
    rows = [
        *make_daily_events(1, 2),
        {"user_id": "nobody"},
        {"device_category": "fridge"},
    ]
    with warehouse.atomic():
        batch_df = warehouse.stage(make_df(spark, WEB_EVENTS, rows).coalesce(1))
        with recorded_writes(monkeypatch, spark) as written_dfs:
            validated._append_events(warehouse, WEB_EVENTS, batch_df)
        [appended_df] = [
            df for df in written_dfs if "page_path" in df.columns and df.count() > 2
        ]
        assert moved(appended_df, "page_path") == 0
    assert warehouse.read("web_events").count() == 40
    assert values(warehouse.read("web_events_quarantine"), "reason") == [
        "invalid",
        "orphaned",
    ]


def test_delivery_aggregates_sessions_once(spark, warehouse, monkeypatch, at_scale):
    batch_df = make_df(
        spark,
        WEB_EVENTS,
        [event | {"session_id": "s"} for event in make_daily_events(1, 2)],
    )
    with warehouse.atomic(), recorded_writes(monkeypatch, spark) as written_dfs:
        features.apply_web_delivery(warehouse, batch_df)
        [updated_df] = [
            df for df in written_dfs if {"day_events", "events_added"} <= {*df.columns}
        ]
        assert moved(updated_df, "session_id") == 0
    assert values(warehouse.read("web_profiles"), "total_sessions", "active_days") == [
        (1, 2)
    ]


def test_web_profile_does_not_shuffle_one_row_per_active_day(spark):
    days = [None, *(date(1970, 1, 1) + timedelta(offset) for offset in range(-64, 70))]
    rows = [
        {"user_id": "ann", "session_id": "s", "event_date": day} for day in days * 2
    ]
    profile_df = web_profile(make_df(spark, WEB_EVENTS, rows).repartition(2))
    assert moved(profile_df, "user_id") - len(rows) < 20
    columns = ("total_pageviews", "total_sessions", "active_days", "last_event_date")
    assert values(profile_df, *columns) == [(270, 1, 134, days[-1])]


def test_event_backfill_shuffles_only_duplicates_and_late_events(
    spark, warehouse, tmp_path, monkeypatch, at_scale, all_large
):
    def spy_store_landed(warehouse, table, df):
        shuffled_counts.append(moved(df, "page_path"))
        return original_store_landed(warehouse, table, df)

    shuffled_counts = []
    original_store_landed = events.store_landed
    monkeypatch.setattr(events, "store_landed", spy_store_landed)
    rows = make_daily_events(1, 5, 9)
    late_event = rows[0] | {"event_id": "late", "created_at": may_datetime(10)}
    feed_df = make_df(spark, WEB_EVENTS, [*rows, rows[0], late_event]).coalesce(1)
    stored_df = jobs.ingest_events(
        BackfillStream(warehouse, str(tmp_path / "landing"), feed=feed_df)
    )
    assert values(stored_df) == values(feed_df.distinct()) and shuffled_counts == [
        2,
        0,
        1,
    ]
