"""Update stored rows with Spark joins over the affected partitions, pruning the others."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame

from readerbase.operators.frames import (
    aggregate,
    assign,
    estimated_bytes,
    project,
    union_all,
)
from readerbase.operators.joins import KeyFilter, fits_broadcast
from readerbase.sources.layout import KeyBucketLayout, get_partition_names
from readerbase.sources.warehouse import Warehouse

# Each task sorts the rows it rewrites, which take about ten times their Parquet size in memory.
BYTES_PER_TASK = 16 << 20
MAX_SCANS = 32
# Maximum keys per partition for a shuffle hash join, which avoids sorting the stored rows.
MAX_HASHED_KEYS = 500_000


class BatchKeys:
    """A batch's keys, used to read and rewrite tables partitioned by the same key columns.

    Rows whose key columns are all null are treated as sharing one key, so replays are idempotent
    for them too.
    """

    def __init__(self, warehouse: Warehouse, keys: DataFrame) -> None:
        self._warehouse = warehouse
        self._layout = KeyBucketLayout(tuple(keys.columns), warehouse.key_partitions)
        # If the keys had more partitions than the table has buckets, Spark would shuffle the table.
        self._keys = self._layout.arrange(keys.distinct())
        self._keyless = " AND ".join(f"{name} IS NULL" for name in keys.columns)
        key_counts = aggregate(
            keys, self._layout.value, self._keyless, size="count(*)"
        ).collect()
        self._partitions = {str(partition) for partition, _, _ in key_counts}
        self._has_keyless = any(is_null_key for _, is_null_key, _ in key_counts)
        if not fits_broadcast(keys) and all(
            row.size <= MAX_HASHED_KEYS for row in key_counts
        ):
            self._keys = self._keys.hint("shuffle_hash")

    def stored(self, table: str) -> DataFrame | None:
        """Return the table's rows matching these keys, or None if the table does not exist."""
        if (
            matched := self._joined(table, "left_semi")
        ) is None or not self._has_keyless:
            return matched
        return matched.unionByName(
            self._warehouse.read(table, self._partitions).filter(self._keyless)
        )

    def rewrite(self, table: str, df: DataFrame) -> None:
        """Replace the table's rows for these keys with ``df``, deleting keys absent from it.

        Only the new rows are shuffled; retained rows are copied without a shuffle.
        """
        self._warehouse.overwrite(table, self._with_kept(table, df), self._partitions)

    def upsert(self, table: str, df: DataFrame) -> DataFrame:
        """Like ``rewrite``, for rows with an ``action``. Return the full table with that column."""
        merged = assign(
            self._with_kept(table, df), action="coalesce(action, 'unchanged')"
        )
        return _overwrite_with_actions(
            self._warehouse, table, merged, self._partitions
        )()

    def _with_kept(self, table: str, df: DataFrame) -> DataFrame:
        partitioned = self._layout.arrange(df)
        if (retained := self._joined(table, "left_anti")) is None:
            return partitioned
        if self._has_keyless:
            retained = retained.filter(f"NOT ({self._keyless})")
        return retained.unionByName(partitioned, allowMissingColumns=True)

    def _joined(self, table: str, how: str) -> DataFrame | None:
        if self._warehouse.layout(table) != self._layout:
            raise ValueError(f"{table!r} is not partitioned by {self._layout.key}")
        if (stored := self._warehouse.find(table, self._partitions)) is None:
            return None
        return stored.join(self._keys, self._keys.columns, how).selectExpr(
            *stored.columns
        )


def upsert_rows(
    warehouse: Warehouse,
    table: str,
    updates: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> Callable[[], DataFrame]:
    """Upsert ``updates`` into the table partitions that hold their keys, using ``merge_fn``.

    Returns a callable that reads the full table with each row's ``action``.
    """
    layout = warehouse.layout(table)
    affected_partitions = get_partition_names(updates, layout)
    merged = merge_fn(
        warehouse.read(table, affected_partitions), layout.arrange(updates)
    )
    return _overwrite_with_actions(warehouse, table, merged, affected_partitions)


def revise(
    warehouse: Warehouse,
    table: str,
    key_filter: KeyFilter,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Rewrite only the partitions with rows matching ``key_filter``, applying ``transform``.

    Returns the matching rows as they were before the rewrite.
    """
    layout = warehouse.layout(table)
    stored = warehouse.read(table)
    if layout is None:
        if not key_filter.of(stored).isEmpty():
            warehouse.replace(table, transform(stored))
        return key_filter.of(stored)
    partitions = get_partition_names(key_filter.of(stored), layout)
    stored = warehouse.read(table, partitions)
    if partitions:
        # A broadcast join does not shuffle the rows, so they need no repartitioning.
        if fits_broadcast(key_filter.wanted):
            transformed = transform(
                _read_in_split_scans(warehouse, table, sorted(partitions))
            )
        else:
            transformed = layout.arrange(transform(stored))
        warehouse.overwrite(table, transformed, partitions)
    return key_filter.of(stored)


def _read_in_split_scans(
    warehouse: Warehouse, table: str, partitions: list[str]
) -> DataFrame:
    """Read a large table's partitions in several scans, as Spark splits each across all cores."""
    bytes_per_scan = BYTES_PER_TASK * warehouse.spark.sparkContext.defaultParallelism
    num_scans = min(
        estimated_bytes(warehouse.read(table)) // bytes_per_scan + 1,
        MAX_SCANS,
        len(partitions),
    )
    if isinstance(warehouse.layout(table), KeyBucketLayout):
        num_scans = 1
    return union_all(
        warehouse.read(table, partitions[offset::num_scans])
        for offset in range(num_scans)
    )


def _overwrite_with_actions(
    warehouse: Warehouse, table: str, df: DataFrame, partitions: Collection[str]
) -> Callable[[], DataFrame]:
    unchanged = warehouse.read(
        table, {*map(str, range(warehouse.key_partitions))} - {*partitions}
    )
    read_written = warehouse.overwrite(table, df, partitions, audit=["action"])
    return lambda: read_written().unionByName(
        project(unchanged, "*", action="'unchanged'")
    )
