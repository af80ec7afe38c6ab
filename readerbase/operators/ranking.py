"""Exact global row numbering without shuffling the table into a single partition."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from readerbase.operators.frames import aggregate, from_records, project
from readerbase.operators.joins import lookup_join
from readerbase.sources.scratch import checkpoint, materialize


class RankedRows(NamedTuple):
    """The ranked rows and the row count for each value of ``count_by``."""

    rows: DataFrame
    counts: Counter


def rank_rows(
    df: DataFrame, order_by: Sequence[Column | str], count_by: str = "true"
) -> RankedRows:
    """Add a consecutive, 1-based ``rank``. ``order_by`` must end in a unique key.

    The rows are range-sorted and checkpointed, which fixes each row's partition and its position
    within it. The rank is that position plus the sizes of the preceding partitions. Only those
    sizes are collected, grouped by ``count_by``, which must be a low-cardinality expression.
    """
    indexed = project(
        checkpoint(df.orderBy(*order_by)),
        "*",
        sort_partition="spark_partition_id()",
        # The lower 33 bits of this ID are the row's index within its partition.
        sort_position=f"monotonically_increasing_id() & {2**33 - 1}",
    )
    partition_sizes, counts = Counter(), Counter()
    counts_df = aggregate(
        indexed, "sort_partition", f"{count_by} AS value", size="count(*)"
    )
    for partition, value, size in counts_df.collect():
        partition_sizes[partition] += size
        counts[value] += size

    offsets, offset = [], 0
    for partition in sorted(partition_sizes):
        offsets.append({"sort_partition": partition, "preceding_rows": offset})
        offset += partition_sizes[partition]
    offsets_df = from_records(
        df.sparkSession, offsets, "sort_partition int, preceding_rows bigint"
    )
    joined = indexed.join(broadcast(offsets_df), "sort_partition", "left")
    return RankedRows(
        project(joined, *df.columns, rank="preceding_rows + sort_position + 1"), counts
    )


def rank_within(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based ``rank`` within its non-null ``group_col``, and the ``group_size``.

    Unlike a window function, this distributes a large group across many tasks. ``order_by`` must
    end in a unique key.
    """
    ranked = rank_rows(df, [group_col, *order_by]).rows
    groups = materialize(
        aggregate(ranked, group_col, first_rank="min(rank)", group_size="count(*)")
    )
    joined = lookup_join(ranked, groups, group_col, spread_by="rank")
    return project(joined, *df.columns, "group_size", rank="rank - first_rank + 1")
