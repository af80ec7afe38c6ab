"""Validate rows against table constraints and route each to the table or its quarantine table.

A row's validity depends on its own values, its account and the rows that share its unique value.
A change batch therefore only revalidates its own keys, rows whose account was added or removed, and
rows that share a unique value with either. This requires the tables to be unchanged since the last
validated load; after an unvalidated merge or a streaming write, the next load revalidates all rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from readerbase.jobs.erasures import held_rows, apply_erasures
from readerbase.jobs.merges import BatchKeys
from readerbase.operators.constraints import (
    flag_conflicts,
    with_rejection_reason,
    find_unknown_user_ids,
)
from readerbase.operators.frames import union_all
from readerbase.operators.joins import KeyFilter
from readerbase.operators.versions import get_latest_records
from readerbase.session import run_concurrently
from readerbase.sources.schemas import FEEDS, USER_ACCOUNTS, DeliveryMode, Table
from readerbase.sources.warehouse import Warehouse

# Metadata key for the revisions at which these tables were last known to be fully validated.
VALIDATED_REVISIONS = "judged_revisions"
_VALIDATED_TABLES = [
    name
    for feed in FEEDS
    if feed.delivery is DeliveryMode.CHANGES
    for name in (feed.name, feed.quarantine)
]


def find_orphan_user_ids(warehouse: Warehouse, dfs: Iterable[DataFrame]) -> DataFrame:
    """Return the user ids in any of ``dfs`` that have no stored account, using a single join."""
    user_ids = union_all(df.select("user_id") for df in dfs)
    return warehouse.stage(
        find_unknown_user_ids(user_ids, warehouse.read(USER_ACCOUNTS.name))
    )


def validate_rows(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    orphan_ids: DataFrame | None = None,
) -> DataFrame:
    """Add a row-level rejection ``reason``: 'invalid', 'orphaned', or null for valid rows.

    Pass ``orphan_ids`` if they have already been computed.
    """
    if table is USER_ACCOUNTS:
        return with_rejection_reason(df, table)
    if orphan_ids is None:
        orphan_ids = find_orphan_user_ids(warehouse, [df])
    return with_rejection_reason(df, table, orphan_ids)


def validate_and_replace(
    warehouse: Warehouse,
    table: Table,
    versions: DataFrame,
    orphan_ids: DataFrame | None = None,
) -> None:
    """Validate the latest versions and replace a change or snapshot table and its quarantine."""
    with warehouse.atomic():
        _write_valid_and_quarantined(
            table,
            _validate_versions(warehouse, table, versions, orphan_ids),
            warehouse.replace,
        )


def validate_and_merge(
    warehouse: Warehouse,
    table: Table,
    batch: DataFrame,
    turnover: Iterable[KeyFilter] = (),
) -> None:
    """Merge a change batch into a table and its quarantine. Requires ``is_validation_current``.

    ``turnover`` selects users whose account was just added or removed. The result matches
    ``validate_and_replace`` over all versions, but only the affected partitions are rewritten.
    """

    def read_with_quarantine(read_fn: Callable[[str], DataFrame]) -> DataFrame:
        names = (table.name, table.quarantine)
        return union_all(read_fn(name).select(*table.columns) for name in names)

    with warehouse.atomic():
        # A batch at least as large as the table mostly repeats stored rows.
        if batch.count() >= warehouse.read(table.name).count():
            batch = warehouse.stage(_exclude_known_versions(warehouse, table, batch))
        existing = read_with_quarantine(
            BatchKeys(warehouse, batch.select(table.key)).stored
        )
        changed_user_dfs = [
            users.of(read_with_quarantine(warehouse.read)) for users in turnover
        ]
        affected = warehouse.stage(
            union_all([batch.select(*table.columns), existing, *changed_user_dfs])
        )
        # Check old and new unique values, since releasing a value can resolve a conflict.
        conflict_candidates = KeyFilter(affected.select(table.unique)).of(
            read_with_quarantine(warehouse.read)
        )
        versions = warehouse.stage(affected.unionByName(conflict_candidates))
        affected_keys = BatchKeys(warehouse, versions.select(table.key))
        _write_valid_and_quarantined(
            table, _validate_versions(warehouse, table, versions), affected_keys.rewrite
        )


def is_validation_current(warehouse: Warehouse) -> bool:
    """Return whether the change feed tables are unchanged since ``record_validated_revisions``."""
    return warehouse.note(VALIDATED_REVISIONS) == [
        *map(warehouse.revision, _VALIDATED_TABLES)
    ]


def record_validated_revisions(warehouse: Warehouse) -> None:
    warehouse.set_note(
        VALIDATED_REVISIONS, [*map(warehouse.revision, _VALIDATED_TABLES)]
    )


@contextmanager
def keeping_verdicts(warehouse: Warehouse) -> Iterator[None]:
    """Open a transaction that may move or delete rows but must not change the others' validity."""
    with warehouse.atomic():
        was_current = is_validation_current(warehouse)
        yield
        if was_current:
            record_validated_revisions(warehouse)


def _exclude_known_versions(
    warehouse: Warehouse, table: Table, versions: DataFrame
) -> DataFrame:
    """Drop versions that are older than or identical to a stored or quarantined version."""
    is_duplicate = " AND ".join(f"new.{name} <=> old.{name}" for name in table.columns)
    join_condition = f"new.{table.key} = old.{table.key} AND (new.updated_at < old.updated_at OR {is_duplicate})"
    versions = warehouse.layout(table.name).arrange(versions).alias("new")
    for name in (table.name, table.quarantine):
        versions = versions.join(
            warehouse.read(name).alias("old"), expr(join_condition), "left_anti"
        )
    return versions


def _validate_versions(
    warehouse: Warehouse,
    table: Table,
    versions: DataFrame,
    orphan_ids: DataFrame | None = None,
) -> DataFrame:
    latest = apply_erasures(warehouse, get_latest_records(versions, table), table)
    validated = validate_rows(warehouse, table, latest, orphan_ids)
    if table.unique:
        validated = flag_conflicts(validated, table, held_rows(warehouse, table))
    return warehouse.stage(validated)


def _write_valid_and_quarantined(
    table: Table, validated: DataFrame, write_fn: Callable[[str, DataFrame], object]
) -> None:
    outputs = {
        table.name: validated.filter("reason IS NULL").selectExpr(*table.columns),
        table.quarantine: validated.filter("reason IS NOT NULL"),
    }
    run_concurrently(
        validated.sparkSession, lambda name: write_fn(name, outputs[name]), outputs
    )
