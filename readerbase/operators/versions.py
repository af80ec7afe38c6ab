"""Operators that deduplicate feeds to their latest records and merge changes into stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from readerbase.functions import first_match, literal
from readerbase.operators.frames import aggregate, project
from readerbase.sources.schemas import DAILY_FEEDS, DeliveryMode, Table


def max_row_per_key(
    df: DataFrame, key: str, order_by: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the row with the greatest ``order_by`` per ``key``; nulls sort lowest.

    Uses an aggregate rather than a window, so skewed keys are reduced before the shuffle.
    """
    max_df = aggregate(
        df, key, best=f"max_by(struct({', '.join(columns)}), struct({order_by}))"
    )
    return max_df.selectExpr(key, "best.*")


def get_latest_records(
    df: DataFrame, table: Table, columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per primary key of a feed, with the key and ``columns`` (default: all)."""
    value_columns = [name for name in columns or df.columns if name != table.key]
    if table.delivery is DeliveryMode.CHANGES and value_columns:
        return max_row_per_key(df, table.key, "updated_at", value_columns)
    selected_df = df.selectExpr(table.key, *value_columns) if columns else df
    return (
        selected_df
        if table.delivery is DeliveryMode.SNAPSHOT
        else selected_df.distinct()
    )


def conform_to_schema(
    df: DataFrame, table: Table, now: datetime, natural_key: Sequence[str] = ()
) -> DataFrame:
    """Select and cast the columns of ``df`` to match the table's schema exactly.

    Null and missing values take the column's default, and missing audit timestamps take ``now``.
    A missing primary key is generated by hashing ``natural_key``, so reruns produce the same ids.
    """
    source_exprs = {"created_at": literal(now), "updated_at": literal(now)}
    if natural_key:
        source_exprs[table.key] = (
            f"sha2(to_json(struct({', '.join(natural_key)})), 256)"
        )
    source_exprs |= {name: name for name in df.columns}
    column_exprs = {}
    for field in table.fields:
        value_expr = source_exprs.get(field.name, "NULL")
        if field.default is not None:
            value_expr = f"coalesce(CAST({value_expr} AS {field.type}), {literal(field.default)})"
        column_exprs[field.name] = f"CAST({value_expr} AS {field.type})"
    return project(df, **column_exprs)


def merge_versions(
    stored_df: DataFrame | None, batch_df: DataFrame, table: Table
) -> DataFrame:
    """Merge a change feed batch into the stored table with a single shuffle.

    The version with the latest ``updated_at`` on either side is kept, so late-arriving and replayed
    records are safe. ``action`` is 'inserted', 'updated', 'stale' (the batch had only older
    versions) or 'unchanged'. An update never advances ``created_at``: it remains the key's first
    load time where it records load time, and otherwise the value from the first version seen.
    """
    versions_df = project(batch_df, "*", arriving="true")
    if stored_df is not None:
        existing_df = project(stored_df, "*", arriving="false")
        versions_df = versions_df.unionByName(existing_df, allowMissingColumns=True)
    value_columns = [
        name for name in versions_df.columns if name not in (table.key, "arriving")
    ]
    first_created_at = "min_by(created_at, struct(arriving, updated_at))"
    merged_df = aggregate(
        versions_df,
        table.key,
        newest=f"max_by(struct({', '.join(value_columns)}), struct(updated_at, arriving))",
        created_at="min(created_at)" if table in DAILY_FEEDS else first_created_at,
        stored_version="max(updated_at) FILTER (WHERE NOT arriving)",
        arrived_version="max(updated_at) FILTER (WHERE arriving)",
    )
    action_cases = [
        ("stored_version IS NULL", "inserted"),
        ("arrived_version > stored_version", "updated"),
        ("arrived_version < stored_version", "stale"),
    ]
    value_exprs = [
        name if name == "created_at" else f"newest.{name}" for name in value_columns
    ]
    return project(
        merged_df,
        table.key,
        *value_exprs,
        action=first_match(action_cases, "unchanged"),
    )


def upsert(
    target: DataFrame, updates: DataFrame, key: str, insert_only: Sequence[str] = ()
) -> DataFrame:
    """Insert new keys and overwrite the columns present in ``updates``, including with nulls.

    ``insert_only`` columns keep their stored values. ``action`` is 'inserted', 'updated' or
    'unchanged'. Both inputs must have at most one row per key.
    """
    update_aliases = {f"new_{name}": name for name in updates.columns if name != key}
    joined_df = project(target, "*", is_stored="true").join(
        project(updates, key, **update_aliases, is_given="true"), key, "full"
    )

    def build_merge_expr(name: str) -> str:
        if f"new_{name}" not in update_aliases:
            return name
        use_new_value = "is_stored IS NULL" if name in insert_only else "is_given"
        return f"if({use_new_value}, new_{name}, {name})"

    action_expr = first_match(
        [("is_stored IS NULL", "inserted"), ("is_given", "updated")], "unchanged"
    )
    return project(
        joined_df,
        **{name: build_merge_expr(name) for name in target.columns},
        action=action_expr,
    )
