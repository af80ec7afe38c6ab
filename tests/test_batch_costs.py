"""Test that scan, shuffle and write costs are proportional to the size of the batch."""

import pyarrow.parquet as pq
import pytest

from readerbase.jobs import events, identity, load, screening
from readerbase.sources import layout
from readerbase.sources.feeds import Feeds
from readerbase.sources.schemas import (
    AFFILIATE_CLICKS,
    SUBSCRIPTIONS,
    USER_ACCOUNTS,
    WEB_EVENTS,
)
from readerbase.streaming import jobs as streams
from readerbase.streaming.file_stream import FileStream
from readerbase.streaming.visits import maintain_visits
from tests.plans import (
    find_executed_nodes,
    get_metric,
    recorded_writes,
    find_table_scans,
    get_shuffled_tables,
)
from tests.support import (
    LARGE_TABLE_CONF,
    make_arrow_table,
    make_df,
    may_datetime,
    session_options,
    values,
)


def get_wide_shuffle_row_counts(df):
    """Return the number of rows written by each shuffle that includes the ``page_path`` column."""
    wide_shuffles = [
        node
        for node in find_executed_nodes(df, "Exchange")
        if "page_path" in node.schema().toDDL()
    ]
    return [get_metric(node, "shuffleRecordsWritten") for node in wide_shuffles]


def hits(*days):
    """Build ten events per day for one device, two of them anonymous."""
    return [
        {
            "event_id": f"{day}/{i}",
            "user_id": "ann" if i > 1 else None,
            "user_pseudo_id": "phone",
            "event_name": "view",
            "event_date": may_datetime(day).date(),
        }
        for day in days
        for i in range(10)
    ]


def test_single_day_batch_scans_only_its_date_partition(spark, warehouse):
    warehouse.append("web_events", make_df(spark, WEB_EVENTS, hits(*range(1, 11))))
    batch_df = make_df(
        spark,
        WEB_EVENTS,
        [*hits(7), {"event_id": "new", "event_date": may_datetime(7).date()}],
    )
    new_events_df = events.prepare_new_events(warehouse, WEB_EVENTS, batch_df)
    assert [
        get_metric(scan, "numOutputRows")
        for scan in find_executed_nodes(new_events_df, "Scan parquet")
    ] == [10]
    assert values(new_events_df, "event_id") == ["new"]


def test_single_sign_in_reads_and_rewrites_one_bridge_partition(
    spark, warehouse, monkeypatch, at_scale
):
    def make_sign_ins(user_id, day, devices):
        common_fields = {"user_id": user_id, "event_timestamp": may_datetime(day)}
        return make_df(
            spark,
            WEB_EVENTS,
            [{"user_pseudo_id": f"d{n}", **common_fields} for n in devices],
        )

    identity.rebuild_bridge(warehouse, make_sign_ins("ann", 9, range(200)))
    before = set(warehouse.folders("identity_bridge"))
    with warehouse.atomic(), recorded_writes(monkeypatch, spark) as written_dfs:
        identity.reconcile_bridge(warehouse, make_sign_ins("bob", 1, [7]))
        for table in ("identity_bridge", "device_sightings"):
            assert (
                max(
                    get_metric(scan, "numFiles")
                    for scan in find_table_scans(written_dfs, table)
                )
                == 1
            )
        assert "identity_bridge" not in get_shuffled_tables(written_dfs[-1])
    assert (
        len(before) > 1 and len(before ^ set(warehouse.folders("identity_bridge"))) == 2
    )
    assert values(warehouse.read("identity_bridge"), "user_id") == ["ann"] * 199 + [
        "bob"
    ]


@pytest.mark.parametrize(
    ("job", "table", "given"),
    [
        (streams.maintain_commerce_features, AFFILIATE_CLICKS, {}),
        (streams.maintain_subscription_features, SUBSCRIPTIONS, {}),
        (maintain_visits, WEB_EVENTS, {"session_id": "s"}),
    ],
)
def test_single_streamed_row_changes_one_partition_per_table(
    warehouse, tmp_path, job, table, given
):
    (tmp_path / "landing").mkdir()
    snapshots = []
    for batch_size in (100, 1):
        pq.write_table(
            make_arrow_table(table, [given] * batch_size),
            tmp_path / f"landing/{batch_size}.parquet",
        )
        job(FileStream(warehouse, str(tmp_path / "landing")))
        snapshots.append(
            {name: set(warehouse.folders(name)) for name in warehouse.tables()}
        )
    before, after = snapshots
    for name in after:
        assert len(before[name] - after[name]) <= len(after[name] - before[name]) == 1


def test_full_load_writes_one_file_per_event_date_and_bounds_other_file_counts(
    spark, data_dir, warehouse
):
    load.reload_tables(Feeds(spark, data_dir), warehouse)
    file_counts = {
        name: len(warehouse.read(name).inputFiles()) for name in warehouse.tables()
    }
    num_days = warehouse.read("web_events").select("event_date").distinct().count()
    assert file_counts.pop("web_events") == num_days
    assert max(file_counts.values()) <= max(
        num_days // 28 + 2, warehouse.key_partitions
    )


@pytest.mark.parametrize(("options", "joins"), [({}, 0), (LARGE_TABLE_CONF, 1)])
def test_deduplication_reuses_date_partitioning_shuffle(
    spark, warehouse, monkeypatch, options, joins
):
    monkeypatch.setattr(layout, "ROWS_PER_FILE", 4)
    warehouse.replace(
        "user_accounts", make_df(spark, USER_ACCOUNTS, [{"user_id": "bob"}])
    )
    events_df = make_df(spark, WEB_EVENTS, hits(1, 1, 2))
    with session_options(spark, options), warehouse.atomic():
        validated_df = screening.validate_rows(warehouse, WEB_EVENTS, events_df)
        repartitioned_df = layout.DAILY_LAYOUT.measure(events_df).gather(
            validated_df, drop_copies=True
        )
        assert (
            get_wide_shuffle_row_counts(repartitioned_df) == [30] * (1 + joins)
            and repartitioned_df.count() == 20
        )
        partition_ids_df = repartitioned_df.selectExpr(
            "spark_partition_id()"
        ).distinct()
        assert partition_ids_df.count() > 2


def test_only_anonymous_events_are_shuffled_for_bridge_join(
    spark, warehouse, monkeypatch, at_scale
):
    events_df = make_df(spark, WEB_EVENTS, hits(1, 1, 2))
    identity.rebuild_bridge(warehouse, events_df)
    with recorded_writes(monkeypatch, spark) as written_dfs:
        identity.write_stitched_events(warehouse, events_df)
    assert get_wide_shuffle_row_counts(written_dfs[0]) == [30, 6]
