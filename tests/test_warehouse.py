"""Tests for committing warehouse tables and reading feeds."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from readerbase.jobs import tenants
from readerbase.operators.versions import conform_to_schema
from readerbase.sources import scratch
from readerbase.sources.feeds import Feeds
from readerbase.sources.layout import NULL_PARTITION
from readerbase.sources.schemas import SOCIAL_EVENTS, SUBSCRIPTIONS, WEB_EVENTS
from readerbase.sources.warehouse import Warehouse
from tests.support import SimulatedCrash, make_df, may_datetime, values


def make_id_value_df(spark, *pairs):
    return spark.createDataFrame(pairs, "id int, value int")


def test_transaction_commits_writes_atomically(spark, warehouse, tmp_path):
    concurrent_reader = Warehouse(spark, str(tmp_path / "warehouse"), warehouse.tenant)
    with warehouse.atomic():
        warehouse.replace("a", make_id_value_df(spark, (1, 1)))
        warehouse.append("b", warehouse.read("a"))
        warehouse.set_note("step", 1)
        assert (concurrent_reader.tables(), concurrent_reader.note("step")) == (
            [],
            None,
        )
    assert (concurrent_reader.tables(), concurrent_reader.note("step")) == (
        ["a", "b"],
        1,
    )
    assert values(concurrent_reader.read("b")) == [(1, 1)]


def test_failed_transaction_rolls_back(spark, warehouse):
    warehouse.replace("a", make_id_value_df(spark, (1, 1)))
    with pytest.raises(SimulatedCrash), warehouse.atomic():
        warehouse.append("a", make_id_value_df(spark, (2, 2)))
        warehouse.replace("b", make_id_value_df(spark, (3, 3)))
        raise SimulatedCrash
    assert warehouse.tables() == ["a"] and values(warehouse.read("a")) == [(1, 1)]


def test_conflicting_commit_cannot_overwrite_earlier_commit(spark, warehouse, tmp_path):
    concurrent_writer = Warehouse(spark, str(tmp_path / "warehouse"), warehouse.tenant)
    with pytest.raises(FileExistsError), warehouse.atomic():
        warehouse.set_note("winner", "slow")
        concurrent_writer.set_note("winner", "quick")
    assert warehouse.note("winner") == "quick"


def test_table_can_be_replaced_by_query_on_itself(spark, warehouse):
    original_df = warehouse.replace("a", make_id_value_df(spark, (1, 1), (2, 2)))
    updated_df = original_df.filter("id = 2").selectExpr("*", "'x' AS why")
    written_df = warehouse.replace("a", updated_df, audit=["why"])
    assert values(written_df) == [(2, 2, "x")] and values(warehouse.read("a")) == [
        (2, 2)
    ]
    assert original_df.count() == 2


def hits(spark, *days):
    return make_df(
        spark,
        WEB_EVENTS,
        [{"event_date": day and may_datetime(day).date()} for day in days],
    )


def test_append_preserves_existing_files_and_schema(spark, warehouse):
    assert warehouse.append("a", make_id_value_df(spark, (1, 1), (2, 1))).row_count == 2
    [first_folder] = warehouse.folders("a")
    assert (
        warehouse.append(
            "a", spark.range(3, 4).selectExpr("2 AS value", "id")
        ).row_count
        == 1
    )
    assert (
        warehouse.append(
            "a", make_id_value_df(spark, (9, 9)).filter("id < 0")
        ).row_count
        == 0
    )
    assert warehouse.folders("a")[:-1] == [first_folder]
    assert values(warehouse.read("a")) == [(1, 1), (2, 1), (3, 2)]


def test_appended_partitions_are_not_rewritten_until_explicit_compaction(
    spark, warehouse
):
    warehouse.append("web_events", hits(spark, 1, 2, None))
    assert Path(warehouse.folders("web_events")[0]).name == "event_date=2026-05-01"
    for _ in range(20):
        folders_before = warehouse.folders("web_events")
        warehouse.append("web_events", hits(spark, 2))
        assert warehouse.folders("web_events")[:-1] == folders_before
    assert warehouse.read("web_events", ["2026-05-02", NULL_PARTITION]).count() == 22
    rows = values(warehouse.read("web_events"))
    tenants.compact(warehouse, "web_events")
    assert len(warehouse.folders("web_events")) == 3
    assert values(warehouse.read("web_events")) == rows


def test_overwrite_replaces_or_clears_only_specified_partitions(spark, warehouse):
    warehouse.append("web_events", hits(spark, 1, 2, 3, None))
    warehouse.append("web_events", hits(spark, 2))
    warehouse.overwrite(
        "web_events", hits(spark, 2, 2, 2), ["2026-05-02", NULL_PARTITION]
    )
    days = [
        event_date.day
        for event_date in values(warehouse.read("web_events"), "event_date")
    ]
    assert days == [1, 2, 2, 2, 3] and len(warehouse.superseded_folders()) == 3
    with pytest.raises(ValueError, match="2026-05-09"):
        warehouse.overwrite("web_events", hits(spark, 9), ["2026-05-02"])


def test_tenant_keeps_initial_key_partition_count(spark, tmp_path):
    initial, reopened = (
        Warehouse(spark, str(tmp_path), key_partitions=count) for count in (3, 50)
    )
    initial.set_note("created", True)
    reopened.replace(
        "commerce_totals", spark.range(99).selectExpr("string(id) AS user_id")
    )
    assert (
        reopened.key_partitions
        == len(reopened.read("commerce_totals").inputFiles())
        == 3
    )


def test_staged_files_are_deleted_after_commit(spark, warehouse):
    with warehouse.atomic():
        staged_df = warehouse.stage(spark.range(3))
        files = [Path(file.removeprefix("file://")) for file in staged_df.inputFiles()]
        warehouse.replace("a", staged_df)
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files) and warehouse.read("a").count() == 3


def test_adopted_external_files_are_never_modified(spark, warehouse, awkward_dir):
    feeds = Feeds(spark, awkward_dir)
    path = feeds.path(SOCIAL_EVENTS)
    events_df = feeds.raw(SOCIAL_EVENTS)
    original_bytes = Path(path).read_bytes()
    tenants.adopt(warehouse, SOCIAL_EVENTS, path)
    warehouse.append(SOCIAL_EVENTS.name, events_df)
    assert warehouse.read(SOCIAL_EVENTS.name).count() == 2 * events_df.count()
    warehouse.replace(SOCIAL_EVENTS.name, events_df.distinct())
    assert warehouse.read(SOCIAL_EVENTS.name).count() == events_df.distinct().count()
    assert Path(path).read_bytes() == original_bytes


def test_superseded_folders_exclude_snapshots_and_uncommitted_writes(
    spark, warehouse, tmp_path
):
    assert warehouse.superseded_folders() == []
    warehouse.replace("a", make_id_value_df(spark, (1, 1)))
    [old_folder] = warehouse.folders("a")
    warehouse.snapshot("a", "a_before")
    warehouse.replace("a", make_id_value_df(spark, (2, 2)))
    assert warehouse.superseded_folders() == [] and values(
        warehouse.read("a_before")
    ) == [(1, 1)]
    warehouse.drop("a_before")
    with warehouse.atomic():
        warehouse.replace("b", make_id_value_df(spark, (3, 3)))
        concurrent_reader = Warehouse(
            spark, str(tmp_path / "warehouse"), warehouse.tenant
        )
        assert concurrent_reader.superseded_folders() == [old_folder]


@pytest.mark.parametrize("tenant", ["", "../other", "a/b", "*"])
def test_path_unsafe_tenant_name_is_rejected(spark, tmp_path, tenant):
    with pytest.raises(ValueError):
        Warehouse(spark, str(tmp_path), tenant)


def test_scratch_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in scratch.materialize(spark.range(3)).inputFiles()
    )
    assert Warehouse.scratch(spark).home.startswith(checkpoint_dir)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("feed_format", ["csv", "json", "orc"])
def test_reads_non_parquet_feed_formats(spark, data_dir, tmp_path, feed_format):
    source_df = Feeds(spark, data_dir).raw(SUBSCRIPTIONS)
    feeds = Feeds(spark, str(tmp_path), feed_format)
    timestamp_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    source_df.write.save(
        feeds.path(SUBSCRIPTIONS),
        feed_format,
        header=True,
        timestampNTZFormat=timestamp_format,
    )
    assert values(feeds.raw(SUBSCRIPTIONS)) == values(source_df)


def test_conform_to_schema_fills_defaults_audit_timestamps_and_deterministic_key(spark):
    partial_df = spark.createDataFrame(
        [("u1", "9.5", None, "extra"), ("u2", "3", "EUR", "extra")],
        "user_id string, amount string, currency string, note string",
    )
    conformed_df = conform_to_schema(
        partial_df, SUBSCRIPTIONS, may_datetime(3), natural_key=["user_id"]
    )
    assert conformed_df.dtypes == [
        (field.name, field.type) for field in SUBSCRIPTIONS.fields
    ]
    actual = values(
        conformed_df,
        "user_id",
        "amount",
        "currency",
        "billing_cycle_count",
        "created_at",
    )
    assert actual == [
        ("u1", 9.5, "USD", 0, may_datetime(3)),
        ("u2", 3, "EUR", 0, may_datetime(3)),
    ]
    rerun_df = conform_to_schema(
        partial_df.repartition(3),
        SUBSCRIPTIONS,
        may_datetime(4),
        natural_key=["user_id"],
    )
    keys = values(conformed_df, "subscription_id")
    assert keys == values(rerun_df, "subscription_id") and len(set(keys)) == 2
