"""Record a tenant's erasures and apply them to later writes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from readerbase.functions import literal
from readerbase.operators.constraints import any_violation_expr
from readerbase.operators.frames import aggregate, assign, project, union_all
from readerbase.operators.joins import KeyFilter, lookup_join
from readerbase.sources.schemas import (
    FEEDS,
    IDENTITY_BRIDGE,
    TIMESTAMP_TYPE,
    USER_ACCOUNTS,
    Table,
)
from readerbase.sources.warehouse import Warehouse

# Tombstones for erased ids. ``unlinks`` is true if the account existed and its events were
# anonymized rather than deleted.
ERASED_USERS = "erased_users"
# Keys whose versions up to ``held_until`` are excluded from their table, because they lost a
# uniqueness conflict to an erased row or belonged to an erased user. After the erasure, no other
# table records the reason.
WITHHELD_ROWS = "held_rows"


def record_erasure(
    warehouse: Warehouse, users_df: DataFrame, keep_unlinked: bool = True
) -> None:
    """Record tombstones for the distinct user ids in ``users_df``.

    Call this just before deleting their rows, in the same transaction.
    """
    if (tombstones_df := warehouse.find(ERASED_USERS)) is not None:
        users_df = users_df.join(
            project(tombstones_df, user_id="erased_id"), "user_id", "left_anti"
        )
    user_filter = KeyFilter(users_df)
    accounts_df = warehouse.find(USER_ACCOUNTS.name)
    matched_accounts_df = (
        users_df.limit(0) if accounts_df is None else user_filter.of(accounts_df)
    )
    erased_df = users_df.join(
        project(matched_accounts_df, "user_id", found="true"), "user_id", "left"
    )
    anonymize_expr = f"found IS NOT NULL AND {keep_unlinked}"
    warehouse.append(
        ERASED_USERS, project(erased_df, erased_id="user_id", unlinks=anonymize_expr)
    )

    withheld_dfs = []
    for table in (*(feed for feed in FEEDS if feed.unique), IDENTITY_BRIDGE):
        if not warehouse.has(table.name):
            continue
        user_rows_df = user_filter.of(warehouse.read(table.name))
        if table is not USER_ACCOUNTS:
            withheld_dfs.append(_build_withheld_rows(user_rows_df, table))
        if table.unique and warehouse.has(table.quarantine):
            conflicts_df = warehouse.read(table.quarantine).filter(
                "reason = 'conflicting'"
            )
            withheld_dfs.append(
                _build_withheld_rows(
                    conflicts_df.join(user_rows_df, table.unique, "left_semi"), table
                )
            )
    if withheld_dfs:
        warehouse.append(WITHHELD_ROWS, union_all(withheld_dfs))


def apply_erasures(warehouse: Warehouse, df: DataFrame, table: Table) -> DataFrame:
    """Apply recorded erasures to incoming rows, as if the rows had been loaded before them.

    Rows of erased users are dropped, except that tables with ``outlives_user`` keep rows that pass
    their constraints, with ``user_id`` set to null, if the user's tombstone has ``unlinks`` set.
    """
    if (tombstones_df := warehouse.find(ERASED_USERS)) is None:
        return df
    lookup_df = project(tombstones_df, "unlinks", user_id="erased_id")
    flagged_df = lookup_join(df, lookup_df, "user_id", spread_by=df.columns[0])
    retain_expr = (
        f"unlinks AND NOT {any_violation_expr(table)}"
        if table.outlives_user
        else "false"
    )
    retained_df = flagged_df.filter(f"unlinks IS NULL OR ({retain_expr})")
    return assign(retained_df, user_id="if(unlinks IS NULL, user_id, NULL)").select(
        *df.columns
    )


def held_rows(warehouse: Warehouse, table: Table) -> DataFrame | None:
    """Return the table's withheld keys, each with its latest ``held_until``.

    Returns None if the ``WITHHELD_ROWS`` table does not exist.
    """
    if (withheld_df := warehouse.find(WITHHELD_ROWS)) is None:
        return None
    table_keys_df = withheld_df.filter(f"table_name = {literal(table.name)}")
    return aggregate(
        table_keys_df, f"row_key AS {table.key}", held_until="max(held_until)"
    )


def _build_withheld_rows(df: DataFrame, table: Table) -> DataFrame:
    version_expr = (
        "updated_at"
        if "updated_at" in table.columns
        else f"CAST(NULL AS {TIMESTAMP_TYPE})"
    )
    return project(
        df, table_name=literal(table.name), row_key=table.key, held_until=version_expr
    )
