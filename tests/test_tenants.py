"""Tests for SQL access to tenant tables, tenant isolation and per-reader data exports."""

import json
from datetime import datetime
from uuid import uuid4

import pytest

from readerbase.jobs import identity, tenants
from readerbase.jobs.records import export_records
from readerbase.plans import loading, render_sql
from readerbase.sources.layout import DAILY_LAYOUT
from readerbase.sources.schemas import FEEDS, IDENTITY_BRIDGE, USER_REQUESTS, WEB_EVENTS
from readerbase.sources.store_schema import PRIOR_STORE
from readerbase.sources.warehouse import Warehouse
from tests.plans import get_metric, recorded_writes, find_table_scans
from tests.support import (
    assert_columns,
    read_feeds_before,
    make_df,
    may_datetime,
    read_feed,
    run_sql,
    values,
    write_feeds,
)
from tests.test_job_sequences import make_event


@pytest.fixture
def prefix():
    return f"test_{uuid4().hex[:8]}_"


def test_catalog_tables_reflect_commits_and_prune_partitions(spark, warehouse, prefix):
    namespace = tenants.provision(warehouse, prefix)
    analyst_session = spark.newSession()
    for table in tenants.TENANT_TABLES:
        expected_dtypes = [(field.name, field.type) for field in table.fields]
        assert (
            analyst_session.table(f"{namespace}.{table.name}").dtypes == expected_dtypes
        )
    events_table = f"{namespace}.web_events"
    with warehouse.atomic():
        for days in ([1, 2, 3], [2, 4]):
            events = [
                make_event(f"{days[0]}/{day}", None, "phone", day) for day in days
            ]
            warehouse.append("web_events", make_df(spark, WEB_EVENTS, events))
        assert analyst_session.table(events_table).isEmpty()
    warehouse.overwrite("web_events", make_df(spark, WEB_EVENTS, []), ["2026-05-03"])
    assert (
        tenants.provision(warehouse, prefix) == namespace
        and analyst_session.table(events_table).count() == 4
    )

    one_day_df = analyst_session.sql(
        f"SELECT event_id FROM {events_table} WHERE event_date = DATE '2026-05-02'"
    )
    [scan] = find_table_scans([one_day_df], "web_events")
    assert (
        "event_date" in scan.partitionFilters().toString()
        and get_metric(scan, "numFiles") == 2
    )
    assert values(one_day_df, "event_id") == ["1/2", "2/2"]

    # Dropping the catalog entries deletes no data, and registering again restores them.
    for database in (namespace, f"{namespace}__files"):
        spark.sql(f"DROP DATABASE {database} CASCADE")
    assert warehouse.register() == namespace and spark.table(events_table).count() == 4


def test_provision_rejects_namespace_owned_by_another_tenant(spark, tmp_path, prefix):
    owner_warehouse, other_warehouse = (
        Warehouse(spark, str(tmp_path), name) for name in ("the-post", "The_Post")
    )
    tenants.provision(owner_warehouse, prefix)
    with pytest.raises(ValueError, match="does not belong"):
        tenants.provision(other_warehouse, prefix)
    assert other_warehouse.tables() == []


def test_reloading_one_tenant_does_not_affect_another(spark, awkward_dir, tmp_path):
    report = loading.provision_tenants(spark, awkward_dir)
    assert_columns("provision_tenants", report)
    stats = {}
    for stage, tenant, table, *metrics in report.collect():
        stats.setdefault((stage, tenant), {})[table] = metrics
    empty_stats = {table.name: [0, 0, 0, None] for table in tenants.TENANT_TABLES}
    assert stats["created", "public"] == stats["created", "second"] == empty_stats
    assert (
        stats["loaded", "public"]
        == stats["loaded", "second"]
        == stats["reloaded", "second"]
    )

    earlier_dir = write_feeds(
        tmp_path, read_feeds_before(awkward_dir, may_datetime(25))
    )
    loads = [
        ("loaded", earlier_dir, may_datetime(25)),
        ("reloaded", awkward_dir, datetime(2026, 6, 1)),
    ]
    for stage, feed_dir, as_of in loads:
        expected_counts = {
            row[0]: row[-1]
            for row in run_sql(render_sql("load_source_tables"), feed_dir)[1]
        }
        table_stats, account_count = (
            stats[stage, "public"],
            expected_counts["user_accounts"],
        )
        assert {
            name: table_stats[name][0] for name in expected_counts
        } == expected_counts
        assert table_stats["feature_store"] == [account_count, account_count, 0, as_of]


def test_export_includes_all_rows_for_readers_and_their_devices(spark, awkward_dir):
    requests = [
        r for r in read_feed(awkward_dir, USER_REQUESTS) if r["request_type"] == "erase"
    ]
    reader_ids = {
        user_id for request in requests for user_id in request["user_ids"]
    } - {None}
    tables = {table: read_feed(awkward_dir, table) for table in (*FEEDS, PRIOR_STORE)}
    columns, bridge = run_sql(render_sql("build_identity_bridge"), awkward_dir)
    tables[IDENTITY_BRIDGE] = [dict(zip(columns, row)) for row in bridge]
    device_owners = {row[0]: row[1] for row in bridge}
    expected = {}
    for table, rows in tables.items():
        time_col = next(
            n
            for n in ("updated_at", "created_at", "last_seen_at")
            if n in table.columns
        )
        for key, row in {
            r[table.key]: r for r in sorted(rows, key=lambda r: r[time_col])
        }.items():
            by_device = table is WEB_EVENTS and row["user_id"] is None
            user_id = (
                device_owners.get(row["user_pseudo_id"])
                if by_device
                else row["user_id"]
            )
            if user_id in reader_ids:
                expected[table.name, key] = (
                    user_id,
                    "device" if by_device else "user",
                    row[time_col],
                    row,
                )

    export_df = loading.export_reader_records(spark, awkward_dir)
    assert_columns("export_reader_records", export_df)
    exported_rows = export_df.collect()
    assert sorted(row[:5] for row in exported_rows) == sorted(
        (*k, *v[:3]) for k, v in expected.items()
    )
    assert {row.matched_by for row in exported_rows} == {"user", "device"}
    for row in exported_rows:
        record, source_row = json.loads(row.record), expected[row[:2]][3]
        primitive_cols = {
            name
            for name, value in source_row.items()
            if isinstance(value, str | int | None)
        }
        assert record.keys() == source_row.keys() and all(
            record[n] == source_row[n] for n in primitive_cols
        )


def test_single_reader_export_skips_most_events(spark, warehouse, monkeypatch):
    user_events = [
        make_event(str(n), f"user {n}", f"device {n}", n % 20 + 1) for n in range(4000)
    ]
    events_df = make_df(
        spark,
        WEB_EVENTS,
        [*user_events, make_event("signed out", None, "device 2007", 15)],
    )
    identity.rebuild_bridge(
        warehouse, warehouse.replace("web_events", DAILY_LAYOUT.arrange(events_df))
    )
    reader_df = spark.createDataFrame([("user 2007",)], "user_id string")
    with warehouse.atomic(), recorded_writes(monkeypatch, spark) as writes:
        export_df = export_records(warehouse, reader_df)
        assert (
            sum(
                get_metric(scan, "numOutputRows")
                for scan in find_table_scans(writes, "web_events")
            )
            < 1000
        )
    assert values(export_df, "row_key") == ["2007", "device 2007", "signed out"]
