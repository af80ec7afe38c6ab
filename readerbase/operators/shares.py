"""Percent-of-total, ordering and top-k helpers for aggregated DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, desc, row_number

from readerbase.functions import percent


def with_total(df: DataFrame, count_col: str) -> DataFrame:
    """Add ``total``, the sum of ``count_col`` over all groups.

    A window would move all groups into one partition, and a dirty category column can have
    unbounded cardinality. The scalar subquery references every column to prevent column pruning,
    so Spark reuses the same shuffle exchange on both sides and scans the table once.
    """
    total_subquery = df.selectExpr(
        f"struct(sum({count_col}) AS total, max(hash(*)))"
    ).scalar()
    return df.withColumn("total", total_subquery["total"])


def with_percent(df: DataFrame, count_col: str, after: str | None = None) -> DataFrame:
    """Insert ``pct``, each group's percent of the total, following ``after`` or ``count_col``."""
    columns = list(df.columns)
    columns.insert(
        columns.index(after or count_col) + 1, f"{percent(count_col, 'total')} AS pct"
    )
    return with_total(df, count_col).selectExpr(*columns)


def order_by_size_desc(df: DataFrame, size_col: str, *keys: str) -> DataFrame:
    """Sort by ``size_col`` descending, breaking ties by ``keys`` ascending with nulls last."""
    return df.orderBy(desc(size_col), *map(asc_nulls_last, keys))


def top_k_rows(df: DataFrame, k: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``k`` rows by ``order_by`` with their ``rank``. Each task keeps only k."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.withColumn("rank", row_number().over(Window.orderBy(*order_by)))
