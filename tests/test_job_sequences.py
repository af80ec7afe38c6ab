"""Jobs run in sequence on one tenant must not revert each other's changes. All data is synthetic."""

import json
from dataclasses import replace

import pyarrow.parquet as pq

from readerbase.jobs import erase, load, refresh, screening, segment
from readerbase.jobs.identity import read_timelines
from readerbase.jobs.ingest import ingest_export
from readerbase.jobs.weekly import WeeklyRun
from readerbase.plans import loading, segmentation
from readerbase.plans.trial import WeeklyDelivery
from readerbase.session import run_concurrently
from readerbase.sources.exports import WEB_EXPORT
from readerbase.sources.feeds import Feeds
from readerbase.sources.landing import EXPORT_LINES
from readerbase.sources.schemas import (
    FEEDS,
    NEWSLETTER,
    SUBSCRIPTIONS,
    USER_ACCOUNTS,
    WEB_EVENTS,
)
from readerbase.sources.store_schema import FEATURE_STORE
from readerbase.sources.warehouse import Warehouse
from readerbase.streaming import jobs as streams
from readerbase.streaming.file_stream import FileStream
from tests.support import (
    make_arrow_table,
    assert_columns,
    make_df,
    may_datetime,
    values,
    write_feeds,
)


def make_event(event_id, user_id, device_id, day, **overrides):
    time_fields = {
        "event_date": may_datetime(day).date(),
        "event_timestamp": may_datetime(day),
        "created_at": may_datetime(day),
    }
    return {
        "event_id": event_id,
        "user_id": user_id,
        "user_pseudo_id": device_id,
        **time_fields,
        **overrides,
    }


PUBLISHER_TABLES = {
    USER_ACCOUNTS: [
        {"user_id": "ann", "email": "shared@mail.example"},
        {"user_id": "bob", "email": "shared@mail.example"},
        {"user_id": "cy"},
        {"user_id": "dee"},
    ],
    WEB_EVENTS: [
        make_event("ann's", "ann", "phone", 1),
        make_event("housemate's", "cy", "phone", 2),
        make_event("cy's", "cy", "laptop", 2),
        make_event("orphaned", "bob", "tablet", 3),
        make_event("ghost's", "ghost", "kiosk", 3),
        make_event("invalid", "ann", "tv", 3, device_category="tv"),
    ],
    SUBSCRIPTIONS: [
        {"subscription_id": "s1", "user_id": "ann", "billing_customer_id": "b"},
        {"subscription_id": "s2", "user_id": "dee", "billing_customer_id": "b"},
    ],
    NEWSLETTER: [
        {"record_id": "n1", "user_id": "ann"},
        {"record_id": "n2", "user_id": "ghost"},
    ],
}


def ingest(spark, warehouse):
    event = make_event("ingested", "dee", "desk", 9) | {"event_name": "view"}
    event |= {"event_timestamp": "2026-05-09T00:00:00.000000"}
    export_rows = [
        {"file_name": "f", "line_no": 1, "line_text": json.dumps(event, default=str)}
    ]
    lines_df = make_df(spark, EXPORT_LINES, export_rows).drop("feed")
    return ingest_export(
        warehouse, WEB_EXPORT, lines_df, warehouse.read("user_accounts")
    ).rows_written


def landed(warehouse, landing_dir, *events):
    landing_dir.mkdir()
    pq.write_table(make_arrow_table(WEB_EVENTS, events), landing_dir / "events.parquet")
    return FileStream(warehouse, str(landing_dir))


def get_key_owners(warehouse):
    """Return a mapping from key to user ID for each source table and the identity bridge."""
    key_columns = {feed.name: feed.key for feed in PUBLISHER_TABLES} | {
        "identity_bridge": "user_pseudo_id"
    }

    def get_users_by_key(table_name):
        return dict(
            values(warehouse.read(table_name), key_columns[table_name], "user_id")
        )

    return dict(
        zip(
            key_columns,
            run_concurrently(warehouse.spark, get_users_by_key, key_columns),
        )
    )


def test_later_jobs_preserve_ingests_erasures_quarantines_and_device_owners(
    spark, warehouse, tmp_path
):
    feeds = Feeds(spark, write_feeds(tmp_path / "feeds", PUBLISHER_TABLES))
    load.reload_tables(feeds, warehouse)
    assert ingest(spark, warehouse) == 1
    stream = landed(
        warehouse, tmp_path / "landing", make_event("streamed", "dee", "laptop", 20)
    )
    streams.ingest_events(stream)
    streams.maintain_bridge(stream)
    labelled_rows = [
        {"user_id": user_id, "persona_label": "loyalist"} for user_id in ("ann", "cy")
    ]
    warehouse.replace("feature_store", make_df(spark, FEATURE_STORE, labelled_rows))
    erase.erase_users(
        warehouse, spark.createDataFrame([("ann",), ("ghost",)], "user_id string")
    )
    expected = {
        "user_accounts": {"cy": "cy", "dee": "dee"},
        "web_events": {
            "ann's": None,
            "housemate's": "cy",
            "cy's": "cy",
            "ingested": "dee",
            "streamed": "dee",
        },
        "subscriptions": {},
        "newsletter": {"n1": None},
        "identity_bridge": {"laptop": "cy", "desk": "dee"},
    }
    assert get_key_owners(warehouse) == expected

    pq.write_table(feeds.raw(WEB_EVENTS).toArrow(), tmp_path / "landing/again.parquet")
    for job in (
        lambda: (streams.ingest_events(stream), streams.maintain_bridge(stream)),
        lambda: load.load_increment(feeds, warehouse),
        lambda: refresh.refresh_sources(feeds, warehouse),
        lambda: WeeklyRun(feeds, warehouse).advance(through="build_features"),
        lambda: ingest(spark, warehouse),
    ):
        job()
        assert get_key_owners(warehouse) == expected
    assert values(segment.export_persona_cache(warehouse), "user_id") == ["cy"]


def test_truncate_allows_reingesting_landed_files(spark, warehouse, tmp_path):
    feeds = Feeds(spark, write_feeds(tmp_path / "feeds", PUBLISHER_TABLES))
    screening.validate_and_replace(warehouse, USER_ACCOUNTS, feeds.raw(USER_ACCOUNTS))
    stream = landed(
        warehouse, tmp_path / "landing", make_event("streamed", "dee", "laptop", 20)
    )
    assert ingest(spark, warehouse) == 1 and streams.ingest_events(stream).count() == 2
    load.reload_tables(feeds, warehouse, truncate=True)
    assert warehouse.read("web_events").count() == 3
    assert ingest(spark, warehouse) == 1 and streams.ingest_events(stream).count() == 5


def test_second_delivery_cascades_account_changes_and_skips_unaffected_partitions(
    spark, warehouse, tmp_path, at_scale
):
    tables = PUBLISHER_TABLES | {
        USER_ACCOUNTS: [
            *PUBLISHER_TABLES[USER_ACCOUNTS],
            {"user_id": "ann", "email": "a" * 255, "updated_at": may_datetime(26)},
        ],
        WEB_EVENTS: [
            *PUBLISHER_TABLES[WEB_EVENTS],
            make_event("signed out", None, "laptop", 5),
            make_event("late sign-in", "dee", "laptop", 1, created_at=may_datetime(27)),
        ],
    }
    first_delivery = WeeklyDelivery(
        spark, write_feeds(tmp_path / "feeds", tables), latest=False
    )
    load.load_increment(first_delivery, warehouse)
    unaffected_partitions = {
        folder for folder in warehouse.folders("web_events") if "05-01" not in folder
    }
    load.load_increment(replace(first_delivery, latest=True), warehouse)
    assert len(unaffected_partitions) == 2 and unaffected_partitions < set(
        warehouse.folders("web_events")
    )
    device_owners = get_key_owners(warehouse)["identity_bridge"]
    assert device_owners == {"phone": "cy", "laptop": "dee", "tablet": "bob"}

    full_load_warehouse = Warehouse.scratch(spark)
    load.reload_tables(Feeds(spark, first_delivery.folder), full_load_warehouse)

    def matches_full_load(table_name):
        return values(warehouse.read(table_name)) == values(
            full_load_warehouse.read(table_name)
        )

    assert warehouse.tables() == full_load_warehouse.tables() and all(
        run_concurrently(spark, matches_full_load, full_load_warehouse.tables())
    )
    user_ids_df = spark.createDataFrame([("dee",)], "user_id string")
    timeline_df = read_timelines(
        warehouse, user_ids_df, may_datetime(1).date(), may_datetime(5).date()
    )
    assert values(timeline_df, "position", "event_id") == [
        (1, "late sign-in"),
        (2, "signed out"),
    ]


def test_late_arriving_weekly_delivery_is_fully_loaded(spark, warehouse, tmp_path):
    late_events = [
        make_event("late", "cy", "laptop", 2),
        make_event("refused", "ghost", "kiosk", 3),
    ]
    for week, events in enumerate(
        [[make_event("timely", "dee", "laptop", 20)], late_events]
    ):
        delivery = {USER_ACCOUNTS: PUBLISHER_TABLES[USER_ACCOUNTS], WEB_EVENTS: events}
        load.load_increment(
            Feeds(spark, write_feeds(tmp_path / str(week), delivery)), warehouse
        )
    assert values(warehouse.read("web_events"), "event_id") == ["late", "timely"]
    assert values(warehouse.read("web_events_quarantine"), "event_id") == ["refused"]
    assert values(warehouse.read("identity_bridge"), "user_id") == ["cy"]


def test_incremental_weekly_run_matches_full_reload_features(spark, awkward_dir):
    pipelines = (segmentation.incremental_weekly_run, segmentation.weekly_audience_run)
    incremental_df, full_df = run_concurrently(
        spark, lambda pipeline: pipeline(spark, awkward_dir), pipelines
    )
    assert values(incremental_df, *full_df.columns) == values(full_df) != []
    assert any(
        row.previous_pageviews != row.total_pageviews
        for row in incremental_df.collect()
    )


def test_reprocessing_same_inputs_after_erasure_is_a_noop(spark, awkward_dir):
    report_df = loading.erasure_safe_reload(spark, awkward_dir)
    assert_columns("erasure_safe_reload", report_df)
    stages = {}
    for stage, table, *counts in report_df.collect():
        stages.setdefault(stage, {})[table] = counts
    assert len(stages["load"]) == len(FEEDS) and any(
        row[-1] for row in stages["ingest"].values()
    )
    assert not any(row[-1] for row in stages["erase"].values())
    assert stages["erase"] == stages["refresh"] == stages["reload"] == stages["replay"]
