"""Ingest landed vendor export files with line-level validation."""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from readerbase.functions import first_match, literal
from readerbase.jobs.erasures import apply_erasures
from readerbase.jobs.events import INGESTED_FILES, store_landed
from readerbase.operators.constraints import (
    any_violation_expr,
    broken_rules,
    flag_accounts,
)
from readerbase.operators.frames import aggregate, project, union_all
from readerbase.operators.joins import anti_join_keys
from readerbase.session import run_concurrently
from readerbase.sources.exports import ExportFormat
from readerbase.sources.layout import DATE_LAYOUTS
from readerbase.sources.schemas import USER_ACCOUNTS, Table
from readerbase.sources.scratch import ScratchSpace, materialize
from readerbase.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REJECTED_LINES = "rejected_lines"
_FILE_KEY = ["file_name", "landed_at"]
_LINE_KEY = ["file_name", "line_no"]


class IngestResult(NamedTuple):
    """Each line's ``status`` and parsed values, and the number of rows appended."""

    lines: DataFrame
    rows_written: int


def ingest_export(
    warehouse: Warehouse,
    export: ExportFormat,
    lines: DataFrame,
    accounts: DataFrame,
    history: DataFrame | None = None,
) -> IngestResult:
    """Append new, valid lines to the export's table and quarantine the rest with their raw text.

    A line's status is 'malformed', 'invalid', 'orphan' (user not in ``accounts``), 'duplicate' or
    'loaded'. A duplicate shares its key with a stored row, an earlier loaded line, or a row in
    ``history``, which holds events stored outside the warehouse. Already ingested files are
    skipped. Lines from erased readers count as orphans and are not stored.
    """
    table = export.table
    if (ingested_files := warehouse.find(INGESTED_FILES)) is not None:
        lines = lines.join(
            ingested_files.filter(f"feed = {literal(export.feed)}"),
            _FILE_KEY,
            "left_anti",
        )
    accounts = apply_erasures(warehouse, accounts.select("user_id"), USER_ACCOUNTS)
    # A key may be redelivered with a different date, so deduplicate against all partitions.
    existing_dfs = [
        df for df in (warehouse.find(table.name), history) if df is not None
    ]
    with ScratchSpace() as scratch:
        parsed = scratch.keep(export.parse(lines))
        validated = materialize(
            _with_status(parsed, table, accounts, existing_dfs, scratch)
        )

    rejected = project(
        apply_erasures(
            warehouse, validated.filter("status <> 'loaded'"), USER_ACCOUNTS
        ),
        *_LINE_KEY,
        "landed_at",
        "line_text",
        "user_id",
        feed=literal(export.feed),
        reason="status",
        broken_rules=f"if(status = 'invalid', {broken_rules(table)}, NULL)",
    )
    loaded = validated.filter("status = 'loaded'").selectExpr(*table.columns)
    partitioned = DATE_LAYOUTS[table.name].arrange(loaded)
    new_files = project(validated, *_FILE_KEY, feed=literal(export.feed)).distinct()
    appends = [
        partial(store_landed, warehouse, table, partitioned),
        partial(warehouse.append, REJECTED_LINES, rejected),
        partial(warehouse.append, INGESTED_FILES, new_files),
    ]
    with warehouse.atomic():
        rows_written, rejected_count, file_count = run_concurrently(
            warehouse.spark, lambda append: append().row_count, appends
        )
    log.info(
        "%s: %d rows written, %d lines refused, %d files",
        table.name,
        rows_written,
        rejected_count,
        file_count,
    )
    return IngestResult(
        validated.selectExpr(*_LINE_KEY, "status", *table.columns), rows_written
    )


def _with_status(
    parsed: DataFrame,
    table: Table,
    accounts: DataFrame,
    existing_dfs: list[DataFrame],
    scratch: ScratchSpace,
) -> DataFrame:
    rejection_rules = [
        ("malformed", "malformed"),
        (any_violation_expr(table), "invalid"),
        ("user_id IS NOT NULL AND NOT has_account", "orphan"),
    ]
    checked = flag_accounts(parsed, accounts, spread_by="file_name, line_no")
    checked = project(checked, *parsed.columns, fault=first_match(rejection_rules))

    # Join each new key's first valid line back on the line key, so duplicates cannot skew the join.
    valid = checked.filter("fault IS NULL")
    first_lines = aggregate(valid, table.key, at="min(struct(file_name, line_no))")
    if existing_dfs:
        # Filter the stored keys to the incoming ones to avoid shuffling the large table.
        existing_keys = union_all(df.selectExpr(table.key) for df in existing_dfs)
        new_keys = anti_join_keys(
            parsed.selectExpr(table.key), parsed.count(), existing_keys, scratch.keep
        )
        first_lines = first_lines.join(new_keys.distinct(), table.key)
    joined = checked.join(
        project(first_lines, "at.*", is_first="true"), _LINE_KEY, "left"
    )
    status_expr = "coalesce(fault, if(is_first, 'loaded', 'duplicate'))"
    return project(joined, *parsed.columns, status=status_expr)
