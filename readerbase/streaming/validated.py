"""Streaming ingestion that enforces a source table's constraints on every micro-batch."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from readerbase.functions import literal
from readerbase.jobs import events
from readerbase.jobs.erasures import held_rows, apply_erasures
from readerbase.jobs.merges import BatchKeys
from readerbase.jobs.screening import validate_rows
from readerbase.operators.constraints import flag_conflicts
from readerbase.operators.frames import aggregate, assign, project, union_all
from readerbase.operators.joins import KeyFilter
from readerbase.sources.layout import DATE_LAYOUTS
from readerbase.sources.schemas import DeliveryMode, Table
from readerbase.sources.warehouse import Warehouse
from readerbase.streaming.file_stream import FileStream


def ingest_validated(stream: FileStream, table: Table) -> DataFrame:
    """Ingest a daily feed, validating rows against the stored accounts, and return the table.

    Each rejected row is quarantined once, as 'invalid', 'orphaned', 'superseded' (by a newer valid
    version) or 'conflicting'. An invalid update therefore leaves the last valid version in place.
    """
    handler = (
        _append_events if table.delivery is DeliveryMode.EVENTS else _upsert_versions
    )
    return stream.maintain(
        table.name, stream.read(table), partial(handler, stream.warehouse, table)
    )


def get_row_statuses(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return the key, version timestamp and ``status`` of each loaded or quarantined row."""
    status_exprs = {
        table.name: "'loaded'",
        table.quarantine: "if(reason = 'orphaned', 'orphan', reason)",
    }
    return union_all(
        project(
            warehouse.read(name),
            table_name=literal(table.name),
            row_key=table.key,
            version_at="updated_at" if "updated_at" in table.columns else "created_at",
            status=status_expr,
        )
        for name, status_expr in status_exprs.items()
    )


def _append_events(warehouse: Warehouse, table: Table, batch: DataFrame) -> None:
    extent = DATE_LAYOUTS[table.name].measure(batch)
    new_df = events.filter_new_rows(
        warehouse, batch, extent, [table.name, table.quarantine]
    )
    validated_df = validate_rows(
        warehouse, table, apply_erasures(warehouse, new_df, table)
    )
    # Re-read large batches from their source files instead of materializing a copy.
    result_df = validated_df if extent.is_large else warehouse.stage(validated_df)
    valid_df = result_df.filter("reason IS NULL").select(*table.columns)
    events.store_landed(
        warehouse,
        table,
        events.deduplicate_and_partition(warehouse, valid_df, extent, new_df),
    )
    events.quarantine(warehouse, table, result_df, also_to=[table.landed_quarantine])


def _upsert_versions(warehouse: Warehouse, table: Table, batch: DataFrame) -> None:
    """Revalidate and upsert the batch's keys and any keys that share a unique value with them."""
    key_cols = [table.key]

    def read_versions(read_table: Callable[[str], DataFrame]) -> DataFrame:
        """Union loaded and quarantined versions, clearing conflict flags for re-evaluation."""
        loaded_df = assign(read_table(table.name), reason="NULL", broken_rules="NULL")
        quarantined_df = read_table(table.quarantine)
        return assign(
            quarantined_df, reason="nullif(reason, 'conflicting')"
        ).unionByName(loaded_df)

    df = incoming_df = validate_rows(
        warehouse, table, apply_erasures(warehouse, batch, table)
    )
    if warehouse.has(table.name):
        if not warehouse.has(table.quarantine):
            warehouse.replace(table.quarantine, incoming_df.limit(0))
        existing_df = read_versions(
            BatchKeys(warehouse, batch.select(*key_cols)).stored
        )
        combined_df = warehouse.stage(incoming_df.unionByName(existing_df))
        unique_filter = KeyFilter(
            combined_df.filter("reason IS NULL").select(table.unique)
        )
        matches_df = read_versions(
            lambda name: unique_filter.of(warehouse.read(name))
        ).filter("reason IS NULL")
        df = combined_df.unionByName(
            read_versions(
                BatchKeys(
                    warehouse, warehouse.stage(matches_df.select(*key_cols))
                ).stored
            )
        )
    versions_df = aggregate(
        df, *table.columns, reason="max(reason)", broken_rules="max(broken_rules)"
    )

    # Join each key's latest valid version back on both key and timestamp to avoid join skew.
    latest_df = aggregate(
        versions_df.filter("reason IS NULL"), *key_cols, updated_at="max(updated_at)"
    )
    joined_df = versions_df.join(
        project(latest_df, "*", is_newest="true"), [*key_cols, "updated_at"], "left"
    )
    flagged_df = assign(
        joined_df, reason="coalesce(reason, if(is_newest, NULL, 'superseded'))"
    )
    checked_df = flag_conflicts(
        flagged_df.select(*incoming_df.columns), table, held_rows(warehouse, table)
    )
    result_df = warehouse.stage(checked_df)
    affected_keys = BatchKeys(warehouse, result_df.select(*key_cols))
    for name in (table.name, table.landed):
        affected_keys.rewrite(
            name, result_df.filter("reason IS NULL").select(*table.columns)
        )
    affected_keys.rewrite(table.quarantine, result_df.filter("reason IS NOT NULL"))
