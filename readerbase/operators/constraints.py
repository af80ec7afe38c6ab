"""Bulk validation of target table constraints: row-level rules, unique keys and foreign keys."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame

from readerbase.functions import first_match, literal, literals
from readerbase.operators.frames import aggregate, assign, project, union_all
from readerbase.operators.joins import flag_members
from readerbase.operators.versions import get_latest_records
from readerbase.sources.schemas import Table


def _iter_rules(table: Table) -> Iterator[tuple[str, str, str]]:
    """Yield (column, rule name, violation condition) for each row-level rule of the table."""
    for field in table.fields:
        if field.required:
            yield field.name, "not_null", f"{field.name} IS NULL"
        if field.allowed:
            yield field.name, "allowed_values", f"{field.name} NOT IN ({literals(field.allowed)})"
        if field.width:
            yield field.name, "width", f"length({field.name}) > {field.width}"


def any_violation_expr(table: Table) -> str:
    """Return a SQL expression that is true if the row violates any rule of the table."""
    return f"coalesce({' OR '.join(condition for _, _, condition in _iter_rules(table))}, false)"


def broken_rules(table: Table) -> str:
    """Return a SQL expression listing (column_name, rule, bad_value) violations; null if none."""
    violations = ", ".join(
        f"if({condition}, named_struct('column_name', '{column}', 'rule', '{rule}',"
        f" 'bad_value', string({column})), NULL)"
        for column, rule, condition in _iter_rules(table)
    )
    return f"if({any_violation_expr(table)}, array_except(array({violations}), array(NULL)), NULL)"


def split_valid(df: DataFrame, table: Table) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid rows and quarantined rows annotated with their ``broken_rules``."""
    is_invalid = any_violation_expr(table)
    quarantine = project(df.filter(is_invalid), "*", broken_rules=broken_rules(table))
    return df.filter(f"NOT {is_invalid}"), quarantine


def rule_violations(quarantine: DataFrame, table: Table) -> DataFrame:
    """Explode quarantined rows into one row per rule violation."""
    id_exprs = [f"{literal(table.name)} AS table_name", f"{table.key} AS row_key"]
    return quarantine.selectExpr(*id_exprs, "inline(broken_rules)")


def find_duplicate_keys(feed: DataFrame, table: Table) -> DataFrame:
    """Return duplicate values of the primary key and the unique column, ignoring nulls.

    The primary key is checked across all input rows, the unique column across latest versions only.
    """
    key_checks = [(table.key, "primary", feed)]
    if table.unique:
        key_checks.append(
            (table.unique, "unique", get_latest_records(feed, table, [table.unique]))
        )
    return union_all(
        project(
            aggregate(
                df.filter(f"{column} IS NOT NULL"), column, occurrences="count(*)"
            ),
            table_name=literal(table.name),
            column_name=literal(column),
            key_value=column,
            key_kind=literal(kind),
            occurrences="occurrences",
        ).filter("occurrences > 1")
        for column, kind, df in key_checks
    )


def flag_accounts(df: DataFrame, accounts: DataFrame, spread_by: str) -> DataFrame:
    """Add a ``has_account`` flag. ``accounts`` must have one row per user id."""
    return flag_members(df, accounts, "user_id", "has_account", spread_by)


def find_orphan_rows(
    tables: Mapping[Table, DataFrame], accounts: DataFrame
) -> DataFrame:
    """Return the distinct keys of rows that reference a missing account, ignoring null user ids."""
    references = _union_user_references(tables).filter("user_id IS NOT NULL")
    orphans = flag_accounts(references, accounts, "row_key").filter("NOT has_account")
    return orphans.drop("has_account").distinct()


def count_orphans(tables: Mapping[Table, DataFrame], accounts: DataFrame) -> DataFrame:
    """Count rows with no account per table, including zero counts. Null user ids are counted."""
    flagged = flag_accounts(_union_user_references(tables), accounts, "row_key")
    count_exprs = {
        table.name: f"count_if(table_name = {literal(table.name)})" for table in tables
    }
    totals = aggregate(flagged.filter("NOT has_account"), **count_exprs)
    return totals.unpivot([], None, "source", "orphan_rows")


def _union_user_references(tables: Mapping[Table, DataFrame]) -> DataFrame:
    return union_all(
        project(
            df, table_name=literal(table.name), row_key=table.key, user_id="user_id"
        )
        for table, df in tables.items()
    )


def find_unknown_user_ids(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the distinct user ids in ``df`` that have no account. Only ``user_id`` is read."""
    users = df.filter("user_id IS NOT NULL").select("user_id").distinct()
    # An anti-join would be pushed below the distinct and shuffle every row of a hot key.
    flagged = users.join(project(accounts, "user_id", known="true"), "user_id", "left")
    return flagged.filter("known IS NULL").drop("known")


def with_rejection_reason(
    df: DataFrame, table: Table, unknown_users: DataFrame | None = None
) -> DataFrame:
    """Add the first applicable rejection ``reason``, or null: 'invalid' (see ``broken_rules``),
    then 'orphaned' (the user id is in ``unknown_users``).

    There are far fewer unknown users than accounts, so they can usually be broadcast.
    """
    reasons = [(any_violation_expr(table), "invalid")]
    if unknown_users is not None:
        df = flag_members(
            df, unknown_users, "user_id", "is_stranger", spread_by=table.key
        )
        reasons.append(("is_stranger", "orphaned"))
    rejection_exprs = {
        "reason": first_match(reasons),
        "broken_rules": broken_rules(table),
    }
    return project(df, *table.columns, **rejection_exprs)


def flag_conflicts(
    validated: DataFrame, table: Table, holds: DataFrame | None = None
) -> DataFrame:
    """Mark a valid row 'conflicting' if another valid row with a smaller key has its unique value.

    Versions of a key in ``holds`` are also marked, up to and including its ``held_until``. Winning
    rows are joined back on the primary key, so a heavily duplicated value causes no skew.
    """
    columns = validated.columns
    if holds is not None:
        hold_reason = (
            "coalesce(reason, if(updated_at <= held_until, 'conflicting', NULL))"
        )
        validated = assign(validated.join(holds, table.key, "left"), reason=hold_reason)
    is_candidate = f"reason IS NULL AND {table.unique} IS NOT NULL"
    winners = aggregate(
        validated.filter(is_candidate), table.unique, winner=f"min({table.key})"
    )
    joined = validated.join(
        project(winners, "winner", **{table.key: "winner"}), table.key, "left"
    )
    conflict_reason = f"if({is_candidate} AND winner IS NULL, 'conflicting', reason)"
    return assign(joined, reason=conflict_reason).select(*columns)
