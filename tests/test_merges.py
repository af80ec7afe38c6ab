"""Tests for upsert and erasure results, and for how much data they scan, shuffle and rewrite."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from readerbase.jobs import erase, features, load, tenants
from readerbase.jobs.merges import BatchKeys
from readerbase.operators import joins
from readerbase.operators.joins import KeyFilter
from readerbase.settings import Settings
from readerbase.sources.feeds import Feeds
from readerbase.sources.layout import DAILY_LAYOUT
from readerbase.sources.store_schema import FEATURE_STORE
from readerbase.sources.warehouse import Warehouse
from tests.plans import (
    get_metric,
    recorded_writes,
    find_table_scans,
    get_shuffled_tables,
)
from tests.support import make_df, collect_by_key, values


def totals(spark, rows):
    return spark.createDataFrame(rows, "user_id string, clicks int").coalesce(1)


def crowd(spark, days=20):
    """Build 3,000 events per day with unique user and device ids, hashed to span the key range."""
    return spark.range(days * 3000).selectExpr(
        "string(id) AS event_id",
        "md5(string(id)) AS user_id",
        "sha1(string(id)) AS user_pseudo_id",
        f"date_add(DATE '2026-05-01', int(id % {days})) AS event_date",
    )


def test_rewrite_inserts_replaces_and_deletes_rows_by_key(spark, warehouse):
    rng, expected = random.Random(4), {}
    for batch_size in (30, 1, 0, 12):
        users = rng.sample(range(40), batch_size)
        batch = {f"u{user}": rng.sample(range(9), rng.randrange(3)) for user in users}
        keys = BatchKeys(
            warehouse,
            totals(spark, [(user, 0) for user in batch] * 2).select("user_id"),
        )
        rows = [(user, clicks) for user in batch for clicks in batch[user]]
        keys.rewrite("commerce_totals", totals(spark, rows))
        expected |= batch
        assert values(keys.stored("commerce_totals")) == sorted(rows)
    # The partition directories hold no stale rows, so any Parquet reader sees the current table.
    files = [
        file
        for path in warehouse.folders("commerce_totals")
        for file in Path(path).glob("part*")
    ]
    stored_rows = [
        row for file in files for row in pq.ParquetFile(file).read().to_pylist()
    ]
    actual = sorted((row["user_id"], row["clicks"]) for row in stored_rows)
    assert actual == sorted((user, n) for user in expected for n in expected[user])
    assert len(warehouse.folders("commerce_totals")) <= warehouse.key_partitions
    with pytest.raises(ValueError, match="not partitioned by"):
        keys.stored("identity_bridge")


def test_rewrite_does_not_shuffle_target_table_with_few_buckets(
    spark, tmp_path, monkeypatch, at_scale
):
    warehouse = Warehouse(spark, str(tmp_path), key_partitions=3)
    warehouse.replace(
        "commerce_totals", totals(spark, [(f"u{n}", 0) for n in range(100)])
    )
    batch_df = warehouse.replace(
        "batch", totals(spark, [(f"u{n}", 1) for n in range(80, 110)])
    )
    with recorded_writes(monkeypatch, spark) as writes:
        BatchKeys(warehouse, batch_df.select("user_id")).rewrite(
            "commerce_totals", batch_df
        )
    assert "commerce_totals" not in get_shuffled_tables(writes[0])
    assert values(warehouse.read("commerce_totals"), "clicks") == [0] * 80 + [1] * 30


def test_single_row_upsert_rewrites_one_partition_without_shuffling_target_table(
    spark, warehouse, monkeypatch, at_scale
):
    readers = [{"user_id": f"u{n}", "persona_label": "loyalist"} for n in range(200)]
    warehouse.replace("feature_store", make_df(spark, FEATURE_STORE, readers))
    dirs_before = set(warehouse.folders("feature_store"))
    updates_df = make_df(spark, FEATURE_STORE, [{"user_id": "u7", "total_sessions": 9}])
    with recorded_writes(monkeypatch, spark) as writes:
        store = collect_by_key(features.store_features(warehouse, updates_df))
    assert (
        len(dirs_before) > 1
        and len(dirs_before ^ set(warehouse.folders("feature_store"))) == 2
    )
    assert [
        get_metric(scan, "numFiles")
        for scan in find_table_scans(writes, "feature_store")
    ] == [1]
    assert "feature_store" not in get_shuffled_tables(writes[0])
    changed_rows = [row for row in store.values() if row.action != "unchanged"]
    assert len(store) == 200 and changed_rows == [store["u7"]]
    assert (store["u7"].total_sessions, store["u7"].persona_label) == (9, "loyalist")


def test_feature_build_and_upsert_join_bucketed_tables_without_shuffling(
    spark, tmp_path, awkward_dir, monkeypatch, at_scale
):
    warehouse = Warehouse(spark, str(tmp_path), key_partitions=3)
    load.reload_tables(Feeds(spark, awkward_dir), warehouse)
    tenants.adopt(warehouse, FEATURE_STORE, f"{awkward_dir}/prior_store.parquet")
    # Disable identity stitching, which would also group the accounts by email address.
    settings = Settings.from_toml("[sources]\nstitch = false")
    with recorded_writes(monkeypatch, spark) as writes:
        features.store_features(warehouse, features.build_features(warehouse, settings))
    build, upsert = writes[0], writes[-1]
    assert find_table_scans(
        [build], "user_accounts"
    ) and "user_accounts" not in get_shuffled_tables(build)
    assert (
        find_table_scans([upsert], "feature_store")
        and get_shuffled_tables(upsert) == set()
    )


@pytest.mark.parametrize("column", ["user_id", "user_pseudo_id"])
def test_key_filter_with_few_ids_skips_most_row_groups(
    spark, warehouse, monkeypatch, column
):
    events_df = warehouse.replace("web_events", DAILY_LAYOUT.arrange(crowd(spark)))
    keys_df = crowd(spark).filter("event_id IN ('1007', '2007', '4013')").select(column)
    matched_df = KeyFilter(keys_df).of(events_df)
    [scan] = find_table_scans([matched_df], "web_events")
    assert (
        get_metric(scan, "numFiles") == 20
        and get_metric(scan, "numOutputRows") <= 4 * 3000
    )
    assert values(matched_df, "event_id") == ["1007", "2007", "4013"]
    monkeypatch.setattr(joins, "MAX_PUSHED_VALUES", 2)
    assert values(KeyFilter(keys_df).of(events_df)) == values(matched_df)


def test_small_erasure_rewrites_one_partition_and_preserves_sort_order(
    spark, warehouse
):
    warehouse.replace("web_events", DAILY_LAYOUT.arrange(crowd(spark, days=5)))
    dirs_before = set(warehouse.folders("web_events"))
    erase.erase_users(warehouse, crowd(spark).filter("event_id = '1007'"))
    [rewritten_dir] = set(warehouse.folders("web_events")) - dirs_before
    [file] = Path(rewritten_dir).glob("part*")
    erased_id, *user_ids = pq.ParquetFile(file).read()["user_id"].to_pylist()
    assert erased_id is None and len(user_ids) == 2999 and user_ids == sorted(user_ids)
