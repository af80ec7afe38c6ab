"""Append event batches incrementally, at a cost that scales with batch size, not table size."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from readerbase.functions import literal
from readerbase.jobs.erasures import apply_erasures
from readerbase.jobs.identity import reconcile_bridge
from readerbase.jobs.web_profiles import record_event_changes
from readerbase.operators.frames import aggregate, estimated_bytes, union_all
from readerbase.operators.joins import (
    MAX_BROADCAST_FINGERPRINTS,
    fingerprint,
    anti_join_keys,
)
from readerbase.settings import SourceSettings
from readerbase.sources.layout import DATE_LAYOUTS, PartitionStats
from readerbase.sources.schemas import IDENTITY_BRIDGE, WEB_EVENTS, Table
from readerbase.sources.warehouse import AppendResult, Warehouse

# The table of loaded export files, and the metadata key for the streams' checkpoint generation.
INGESTED_FILES = "ingested_files"
STREAM_GENERATION = "stream_generation"
# Estimated size at which a feed is likely to be a large batch. Only affects the order of scans.
LARGE_FEED_BYTES = 16 << 20
# Writing a row costs several times as much as reading it, so above this ratio outliers are reread
# instead of staged.
MAX_STAGED_OUTLIER_RATIO = 0.2

_IS_UNIQUE_KEY = "repeated IS NULL"


def compute_feed_extent(
    warehouse: Warehouse, table: Table, feed: DataFrame, load_time_expr: str
) -> PartitionStats:
    """Compute partition statistics for a whole feed.

    The result is for ``advance_watermark`` and ``deduplicate_and_partition`` in the same
    transaction. For a large feed, duplicate keys are found first. They can occur anywhere, and once
    they are known, the scan that counts the rows can also measure how the rest are distributed.
    """
    layout = DATE_LAYOUTS[table.name]
    if estimated_bytes(feed) < LARGE_FEED_BYTES:
        return layout.measure(feed, load_time_expr)
    if (duplicate_keys_df := _find_duplicate_keys(warehouse, feed)) is None:
        return layout.measure(feed, load_time_expr)._replace(passes=[])
    stats = layout.measure(
        _flag_duplicate_keys(feed, duplicate_keys_df), load_time_expr, _IS_UNIQUE_KEY
    )
    return stats._replace(repeated=duplicate_keys_df)


def filter_new_rows(
    warehouse: Warehouse, batch: DataFrame, stats: PartitionStats, tables: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch`` whose key (the first column) is not in any of ``tables``.

    Duplicates always share a partition, so only the partitions listed in ``stats`` are read. The
    result has the same lifetime as a DataFrame returned by ``Warehouse.stage``.
    """
    key_col = batch.columns[0]
    existing_dfs = [
        warehouse.read(name, stats.partitions) for name in tables if warehouse.has(name)
    ]
    if not existing_dfs:
        return batch
    existing_keys_df = union_all(df.select(key_col) for df in existing_dfs)
    return anti_join_keys(batch, stats.size, existing_keys_df, warehouse.stage)


def stage_rejects_and_outliers(
    warehouse: Warehouse, screened: DataFrame, stats: PartitionStats
) -> DataFrame | None:
    """Stage the rejected events and the outliers (rows that need a shuffle) in a single scan.

    Returns None unless ``compute_feed_extent`` found a large batch with few outliers.
    """
    if not stats.is_large or stats.stray_count > MAX_STAGED_OUTLIER_RATIO * stats.size:
        return None
    is_reject_or_outlier = (
        f"reason IS NOT NULL OR NOT {stats.layout.stays(_IS_UNIQUE_KEY, *stats.passes)}"
    )
    return warehouse.stage(
        _flag_duplicate_keys(screened, stats.repeated)
        .filter(is_reject_or_outlier)
        .drop("repeated")
    )


def deduplicate_and_partition(
    warehouse: Warehouse,
    df: DataFrame,
    stats: PartitionStats,
    superset_df: DataFrame | None = None,
    outliers_df: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate ``df`` and partition it for an append in the same transaction.

    In a large batch, duplicates are detected by key fingerprint so that most rows avoid a shuffle.
    Pass ``superset_df`` to read the keys from a superset of ``df`` that is cheaper to scan, and
    ``outliers_df`` to reuse outliers staged by ``stage_rejects_and_outliers``.
    """
    if stats.is_large and stats.passes != []:
        if (duplicate_keys_df := stats.repeated) is None:
            duplicate_keys_df = _find_duplicate_keys(
                warehouse, df if superset_df is None else superset_df
            )
        if duplicate_keys_df is not None:
            flagged_df = _flag_duplicate_keys(df, duplicate_keys_df)
            return stats.gather_strays(flagged_df, _IS_UNIQUE_KEY, outliers_df).drop(
                "repeated"
            )
    return stats.gather(df, drop_copies=True)


def _find_duplicate_keys(warehouse: Warehouse, df: DataFrame) -> DataFrame | None:
    """Return the fingerprints of duplicate keys, or None if there are too many to broadcast."""
    key_counts_df = aggregate(
        df, f"{fingerprint(df.columns[0])} AS repeated", size="count(*)"
    )
    duplicate_keys_df = warehouse.stage(
        key_counts_df.filter("size > 1").select("repeated")
    )
    return (
        duplicate_keys_df
        if duplicate_keys_df.count() <= MAX_BROADCAST_FINGERPRINTS
        else None
    )


def _flag_duplicate_keys(df: DataFrame, repeated: DataFrame) -> DataFrame:
    join_condition = expr(f"repeated = {fingerprint(df.columns[0])}")
    return df.join(broadcast(repeated), join_condition, "left")


def prepare_new_events(
    warehouse: Warehouse, table: Table, batch: DataFrame
) -> DataFrame:
    """Drop already stored or quarantined events, apply erasures and prepare the rest for append."""
    stats = DATE_LAYOUTS[table.name].measure(batch)
    new_df = filter_new_rows(warehouse, batch, stats, [table.name, table.quarantine])
    return deduplicate_and_partition(
        warehouse, apply_erasures(warehouse, new_df, table), stats, new_df
    )


def store(
    warehouse: Warehouse, table: Table, events: DataFrame, also_to: Sequence[str] = ()
) -> AppendResult:
    """Append new events. Web events are also recorded as changes for the web profiles."""
    with warehouse.atomic():
        revision = warehouse.revision(table.name)
        append_result = warehouse.append(table.name, events, also_to)
        if table is WEB_EVENTS and append_result.row_count:
            record_event_changes(warehouse, revision, append_result.read())
    return append_result


def store_landed(warehouse: Warehouse, table: Table, events: DataFrame) -> AppendResult:
    """Append file or stream events, also adding them to the landed table so full loads keep them."""
    with warehouse.atomic():
        append_result = store(warehouse, table, events, also_to=[table.landed])
        if (
            table is WEB_EVENTS
            and append_result.row_count
            and warehouse.has(IDENTITY_BRIDGE.name)
        ):
            reconcile_bridge(warehouse, append_result.read())
    return append_result


def quarantine(
    warehouse: Warehouse,
    table: Table,
    screened: DataFrame,
    also_to: Sequence[str] = (),
    is_staged: bool = False,
) -> AppendResult:
    """Deduplicate the events with a rejection ``reason`` and append them to the quarantine table."""
    rejected_df = screened.filter("reason IS NOT NULL")
    if not is_staged:
        rejected_df = warehouse.stage(rejected_df)
    stats = DATE_LAYOUTS[table.quarantine].measure(rejected_df)
    return warehouse.append(
        table.quarantine, stats.gather(rejected_df, drop_copies=True), also_to
    )


def reset_landed_tables(warehouse: Warehouse, tables: Sequence[Table]) -> None:
    """Drop the landed tables and reset file and stream progress, so the files are ingested again."""
    with warehouse.atomic():
        warehouse.drop(INGESTED_FILES)
        for table in tables:
            warehouse.drop(table.landed)
            warehouse.drop(table.landed_quarantine)
        warehouse.set_note(
            STREAM_GENERATION, (warehouse.note(STREAM_GENERATION) or 0) + 1
        )


def high_water_mark(table: Table) -> str:
    """Return the metadata key of an event feed's watermark, the latest load time read from it."""
    return f"high_water_mark/{table.name}"


def filter_since_watermark(
    warehouse: Warehouse, table: Table, feed: DataFrame, settings: SourceSettings
) -> DataFrame:
    """Return the feed rows loaded since the watermark minus the look-back window."""
    if (watermark := warehouse.note(high_water_mark(table))) is None:
        return feed
    cutoff = datetime.fromisoformat(watermark) - timedelta(days=settings.look_back_days)
    return feed.filter(f"created_at >= {literal(cutoff)}")


def advance_watermark(
    warehouse: Warehouse, table: Table, batch: DataFrame | PartitionStats
) -> None:
    """Advance the watermark to the batch's latest load time. Passing its stats avoids a scan."""
    has_stats = isinstance(batch, PartitionStats)
    if max_load_time := (
        batch.newest if has_stats else batch.selectExpr("max(created_at)").first()[0]
    ):
        watermark_key = high_water_mark(table)
        warehouse.set_note(
            watermark_key,
            max(max_load_time.isoformat(), warehouse.note(watermark_key) or ""),
        )
