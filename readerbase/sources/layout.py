"""Partition layouts for stored tables. Each table has one declared layout, regardless of size.

Event tables are partitioned by date, and tables that are upserted by key are partitioned by a hash
of that key. In both cases the partitions a batch affects can be derived from its rows alone.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from readerbase.functions import literal
from readerbase.operators.frames import aggregate, assign, project, union_all
from readerbase.sources.schemas import (
    EVENT_FEEDS,
    IDENTITY_BRIDGE,
    PUSH_SUBSCRIBERS,
    SUBSCRIPTIONS,
    USER_ACCOUNTS,
    WEB_EVENTS,
)
from readerbase.sources.store_schema import (
    FEATURE_SNAPSHOTS,
    FEATURE_STORE,
    PRIOR_STORE,
)

ROWS_PER_FILE = 1_000_000
# Below this row count, shuffling a batch is faster than profiling its distribution across tasks.
LARGE_BATCH = 500_000
# Skip the shuffle only if the output files average at least MIN_ROWS_PER_FILE rows and at most
# MAX_FILES_IN_PLACE of them are written for each full-size file that a shuffle would produce.
MIN_ROWS_PER_FILE = 2_000
MAX_FILES_IN_PLACE = 64
# Each task sorts its output, so a task with more rows than this writes them in multiple passes.
ROWS_PER_SORT = 600_000
MAX_WRITE_PASSES = 8
# Spark's partition name for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
UPSELL_SIGNALS = "upsell_signals"
UPSELL_TRIGGERS = "upsell_triggers"


class DatePartitionLayout(NamedTuple):
    """Date partitioning: ``column`` holds each row's ``day``, optionally truncated to ``period``."""

    column: str
    day: str
    period: str | None = None
    column_type = "date"

    @property
    def value(self) -> str:
        return self._start(self.day)

    @property
    def load_period(self) -> str:
        """SQL expression for the day or period in which the row was loaded."""
        return self._start("date(created_at)")

    @property
    def lot(self) -> str:
        """SQL expression for the row's load group ID, a hash of its partition and load period."""
        return f"xxhash64({self.value}, {self.load_period})"

    @property
    def partition(self) -> str:
        """SQL expression for the row's partition name."""
        return self._name(self.value)

    def covering(self, days: Collection[str]) -> str:
        """Return a partition filter that selects the partitions containing ``days``."""
        starts = [
            self._start(f"DATE '{day}'")
            for day in sorted(days)
            if day != NULL_PARTITION
        ]
        predicate = f"{self.column} IN ({', '.join(starts) or 'NULL'})"
        return (
            f"{predicate} OR {self.column} IS NULL"
            if NULL_PARTITION in days
            else predicate
        )

    def stays(self, is_single: str, *passes: Collection[int]) -> str:
        """Return a predicate for rows with no duplicates whose load group is in ``passes``."""
        id_list = ", ".join(
            str(group_id) for group_ids in passes for group_id in group_ids
        )
        return f"({is_single} AND {self.lot} IN ({id_list}))"

    def measure(
        self, df: DataFrame, loaded_at: str | None = None, is_single: str | None = None
    ) -> PartitionStats:
        """Count the rows in each partition, reading only the required columns.

        The same scan can also find the latest ``loaded_at`` value and, among the rows matching
        ``is_single``, the load groups that can be written without a shuffle.
        """
        agg_exprs = {
            "size": "count(*)",
            "newest": f"max({loaded_at})" if loaded_at else "NULL",
        }
        keys = {"lot": self.lot, "task": "spark_partition_id()"} if is_single else {}
        keyed_df = project(
            df, "*", **{n: f"if({is_single}, {keys[n]}, NULL)" for n in keys}
        )
        counts_df = aggregate(keyed_df, f"{self.value} AS start", *keys, **agg_exprs)
        stats_df = assign(counts_df, name=self._name("start")).drop("start")
        totals = (
            _aggregate_partition_stats(stats_df) if is_single else stats_df
        ).collect()
        return PartitionStats(
            self,
            partitions={row.name: row.size for row in totals if row.name},
            newest=max((row.newest for row in totals if row.newest), default=None),
            passes=_plan_shuffle_free_passes(totals) if is_single else None,
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        return self.measure(df).gather(df)

    def _name(self, start: str) -> str:
        return f"coalesce(string({start}), '{NULL_PARTITION}')"

    def _start(self, day: str) -> str:
        return f"trunc({day}, '{self.period}')" if self.period else day


class KeyBucketLayout(NamedTuple):
    """Hash partitioning on ``key``, where each partition is also one of Spark's ``buckets``.

    Partitioning allows pruning and per-partition rewrites; bucketing allows shuffle-free joins.
    """

    key: tuple[str, ...]
    buckets: int
    column = "key_hash"
    column_type = "int"

    @property
    def value(self) -> str:
        return f"pmod(hash({', '.join(self.key)}), {self.buckets})"

    @property
    def partition(self) -> str:
        """SQL expression for the row's partition name."""
        return f"string({self.value})"

    def covering(self, partitions: Collection[str]) -> str:
        """Return a partition filter that selects ``partitions``."""
        return f"{self.column} IN ({', '.join(sorted(partitions)) or 'NULL'})"

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition to one task per bucket. Spark skips the shuffle if the input already is."""
        return df.repartition(self.buckets, *self.key)


Layout = DatePartitionLayout | KeyBucketLayout


class PartitionStats(NamedTuple):
    """Statistics for a batch, with the row count of each partition in ``partitions``.

    The optional fields are set only on request: ``newest`` is the latest load time, ``passes``
    holds the row count per load group for each shuffle-free write pass, and ``repeated`` holds the
    fingerprints of duplicate keys.
    """

    layout: DatePartitionLayout
    partitions: Mapping[str, int]
    newest: datetime | None = None
    passes: list[dict[int, int]] | None = None
    repeated: DataFrame | None = None

    @property
    def size(self) -> int:
        return sum(self.partitions.values())

    @property
    def is_large(self) -> bool:
        return self.size >= LARGE_BATCH

    @property
    def stray_count(self) -> int:
        """The number of rows not covered by a shuffle-free write pass."""
        return self.size - sum(
            sum(group_sizes.values()) for group_sizes in self.passes or ()
        )

    def displaced(self) -> PartitionStats:
        """Return a copy without ``passes``, for rows that may since have been repartitioned."""
        return self._replace(passes=None)

    def gather(self, df: DataFrame, drop_copies: bool = False) -> DataFrame:
        """Repartition the measured rows, or a subset, into well-sized files with one shuffle.

        Large partitions are split by a hash of the first column, which is the key. Duplicates share
        a partition and key, so ``drop_copies`` can remove them in the same shuffle.
        """
        n_files = {
            name: -(-size // ROWS_PER_FILE) for name, size in self.partitions.items()
        }
        map_args = ", ".join(
            f"{literal(name)}, {n}" for name, n in n_files.items() if n > 1
        )
        n_slices = (
            f"coalesce(map({map_args})[{self.layout.partition}], 1)"
            if map_args
            else "1"
        )
        keys = {
            self.layout.column: self.layout.value,
            "file_slice": f"pmod(xxhash64({df.columns[0]}), {n_slices})",
        }
        max_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        out_df = assign(df, **keys).repartition(
            min(max_tasks, sum(n_files.values()) or 1), *keys
        )
        return (out_df.distinct() if drop_copies else out_df).select(*df.columns)

    def gather_strays(
        self, df: DataFrame, is_single: str, shuffle_df: DataFrame | None = None
    ) -> DataFrame:
        """Repartition and deduplicate like ``gather``, skipping the shuffle for co-located rows.

        A load group tends to be concentrated in a few tasks. Where the counts confirm this, its
        rows are not shuffled, provided that ``is_single`` rules out duplicates. The remaining rows
        may be passed as ``shuffle_df`` if they were already selected using this object's passes.
        """
        if (passes := self.passes) is None:
            passes = self.layout.measure(df, is_single=is_single).passes
        if shuffle_df is None:
            shuffle_df = (
                df.filter(f"NOT {self.layout.stays(is_single, *passes)}")
                if passes
                else df
            )
        colocated_dfs = (
            df.filter(self.layout.stays(is_single, groups)) for groups in passes
        )
        parts = [*colocated_dfs, self.gather(shuffle_df, drop_copies=True)]
        return union_all(part.select(*shuffle_df.columns) for part in parts)


def _aggregate_partition_stats(df: DataFrame) -> DataFrame:
    """Return totals per partition ``name``, per ``task`` and per co-located load group (``lot``)."""
    totals_df = df.groupingSets(
        [["name"], ["lot"], ["task"]], "name", "lot", "task"
    ).agg(
        expr("sum(size) AS size"),
        expr("count(*) AS files"),
        expr("max(newest) AS newest"),
    )
    file_limits = f"size / {MIN_ROWS_PER_FILE}, {MAX_FILES_IN_PLACE} * ceil(size / {ROWS_PER_FILE})"
    return totals_df.filter(f"lot IS NULL OR files <= least({file_limits})")


def _plan_shuffle_free_passes(totals: list[Row]) -> list[dict[int, int]]:
    """Assign co-located load groups to write passes, round-robin.

    Return no passes if too many are needed or at least half the rows must be shuffled anyway.
    """
    task_sizes = [row.size for row in totals if row.task is not None]
    groups = {row.lot: row.size for row in totals if row.lot is not None}
    n_passes = -(-max(task_sizes, default=0) // ROWS_PER_SORT)
    if n_passes > MAX_WRITE_PASSES or 2 * sum(groups.values()) <= sum(task_sizes):
        return []
    return [
        dict(sorted(groups.items())[i::n_passes])
        for i in range(min(n_passes, len(groups)))
    ]


def get_partition_names(df: DataFrame, layout: Layout) -> set[str]:
    """Return the names of the partitions that the rows of ``df`` belong to."""
    return {name for (name,) in df.selectExpr(layout.partition).distinct().collect()}


DAILY_LAYOUT = DatePartitionLayout("event_date", "event_date")
# Among the event feeds, only accepted web events have enough volume for daily partitions.
DATE_LAYOUTS = {
    **{
        name: DatePartitionLayout("event_month", feed.day, "MONTH")
        for feed in EVENT_FEEDS
        for name in (feed.name, feed.quarantine, feed.landed, feed.landed_quarantine)
    },
    WEB_EVENTS.name: DAILY_LAYOUT,
    WEB_EVENTS.landed: DAILY_LAYOUT,
    "stitched_web_events": DAILY_LAYOUT,
    "visit_events": DAILY_LAYOUT,
    UPSELL_SIGNALS: DatePartitionLayout("week_start", "event_date", "WEEK"),
    UPSELL_TRIGGERS: DatePartitionLayout("week_start", "week_start"),
    FEATURE_SNAPSHOTS.name: DatePartitionLayout("snapshot_date", "snapshot_date"),
}

_USER, _DEVICE = ("user_id",), ("user_pseudo_id",)
# Tables in neither DATE_LAYOUTS nor PARTITION_KEYS are logs or fully overwritten snapshots.
PARTITION_KEYS = {
    **{
        name: (feed.key,)
        for feed in (SUBSCRIPTIONS, PUSH_SUBSCRIBERS)
        for name in (feed.name, feed.quarantine, feed.landed)
    },
    USER_ACCOUNTS.name: _USER,
    USER_ACCOUNTS.quarantine: _USER,
    FEATURE_STORE.name: _USER,
    PRIOR_STORE.name: _USER,
    "previous_feature_store": _USER,
    "fresh_features": _USER,
    "segmentation": _USER,
    "rescored": _USER,
    "commerce_totals": _USER,
    "commerce_features": _USER,
    "subscription_features": _USER,
    "web_profiles": _USER,
    "reader_sessions": (*_USER, "session_id"),
    IDENTITY_BRIDGE.name: _DEVICE,
    "counted_bridge": _DEVICE,
    "device_sightings": _DEVICE,
    "signed_out_activity": _DEVICE,
    "visits": (*_DEVICE, "session_id"),
}
# Columns used for point lookups across all partitions, in any table that has them.
BLOOM_FILTER_COLUMNS = (*_USER, *_DEVICE, SUBSCRIPTIONS.unique, PUSH_SUBSCRIBERS.unique)
