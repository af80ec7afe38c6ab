"""Data quality checks for loaded and derived tables.

A check is a DataFrame of ``(check_name, subject, observed, expected, passed)`` rows, so any number
of checks can run in one query and a failure never hides the others. Pass/fail conditions compare
integer counts with decimal thresholds; the double columns are for display only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from readerbase.functions import first_match, literal
from readerbase.operators.frames import aggregate, project, union_all
from readerbase.settings import DEFAULTS, QualitySettings
from readerbase.sources.schemas import USER_ACCOUNTS, WEB_EVENTS
from readerbase.sources.store_schema import MODEL_FEATURES

# Window expression for the number of accounts. Expects a DataFrame with one row per table.
_ACCOUNT_COUNT_EXPR = (
    f"max(if(table_name = '{USER_ACCOUNTS.name}', row_count, NULL)) OVER ()"
)


class QualityGateError(RuntimeError):
    """Raised when a table fails its required data quality checks."""


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the exact ``row_count`` for each ``table_name``."""
    return union_all(
        aggregate(df, table_name=literal(name), row_count="count(*)")
        for name, df in tables.items()
    )


def check_completeness(
    df: DataFrame,
    columns: Sequence[str] = MODEL_FEATURES,
    minimum: float = DEFAULTS.quality.min_completeness,
) -> DataFrame:
    """Check that each column's non-null fraction is at least ``minimum``, in a single scan."""
    null_count_entries = ", ".join(
        f"'{name}', count(*) - count({name})" for name in columns
    )
    counts_df = aggregate(
        df, size="greatest(count(*), 1)", nulls=f"map({null_count_entries})"
    )
    return project(
        counts_df.selectExpr("size", "explode(nulls) AS (subject, nulls)"),
        check_name="'completeness'",
        subject="subject",
        observed="1 - nulls / size",
        expected=f"double({literal(minimum)})",
        passed=f"size - nulls >= {literal(minimum)} * size",
    )


def check_row_counts(
    counts_df: DataFrame,
    store_name: str,
    targets: Mapping[str, float],
    tolerance: float,
) -> DataFrame:
    """Check the output of ``table_row_counts``: ``store_name`` must have one row per account, and
    each table in ``targets`` must be within ``tolerance`` of its expected rows per account.
    """
    target_expr = first_match(
        (f"table_name = {literal(name)}", rate) for name, rate in targets.items()
    )
    targets_df = project(
        counts_df,
        "*",
        accounts=_ACCOUNT_COUNT_EXPR,
        target=f"CAST({target_expr} AS decimal(16,10))",
    )
    row_count_df = project(
        targets_df.filter(f"table_name = {literal(store_name)}"),
        check_name="'row_count'",
        subject="table_name",
        observed="double(row_count)",
        expected="double(accounts)",
        passed="row_count = accounts",
    )
    within_tolerance = (
        f"abs(row_count - target * accounts) <= {literal(tolerance)} * accounts"
    )
    coverage_df = project(
        targets_df.filter("target IS NOT NULL"),
        check_name="'coverage'",
        subject="table_name",
        observed="try_divide(row_count, accounts)",
        expected="double(target)",
        passed=f"accounts > 0 AND {within_tolerance}",
    )
    return row_count_df.unionByName(coverage_df)


def with_verdict(checks_df: DataFrame) -> DataFrame:
    """Append a 'verdict' row that counts the failed checks and passes only if there are none."""
    summary_df = aggregate(
        checks_df, checks="collect_list(struct(*))", failures="count_if(NOT passed)"
    )
    verdict_expr = (
        "named_struct('check_name', 'verdict', 'subject', 'all', 'observed', double(failures),"
        " 'expected', 0D, 'passed', failures = 0)"
    )
    return summary_df.selectExpr(
        f"inline(array_append(sort_array(checks), {verdict_expr}))"
    )


def validate_store(
    store_name: str,
    store_df: DataFrame,
    sources: Mapping[str, DataFrame],
    settings: QualitySettings = DEFAULTS.quality,
) -> DataFrame:
    """Check a feature store's row count, completeness and source coverage, and append the verdict.

    ``sources`` must contain the accounts table and the tables with a coverage target, each with
    one row per key.
    """
    counts_df = table_row_counts({**sources, store_name: store_df})
    targets = {store_name: 1.0, **settings.coverage_targets}
    count_checks_df = check_row_counts(
        counts_df, store_name, targets, settings.coverage_tolerance
    )
    completeness_df = check_completeness(store_df, minimum=settings.min_completeness)
    return with_verdict(count_checks_df.unionByName(completeness_df))


def enforce_checks(checks_df: DataFrame) -> None:
    """Raise ``QualityGateError`` listing every failed check, if there are any."""
    failures = [
        f"{row.check_name} of {row.subject}: observed {row.observed}, expected {row.expected}"
        for row in checks_df.filter("NOT passed").collect()
    ]
    if failures:
        raise QualityGateError("; ".join(failures))


def load_totals(
    tables: Mapping[str, DataFrame], settings: QualitySettings = DEFAULTS.quality
) -> DataFrame:
    """Run post-load checks on web event volume per account and null user ids in other tables."""
    counts_df = union_all(
        aggregate(
            df,
            table_name=literal(name),
            row_count="count(*)",
            observed=(
                "count(*)" if name == WEB_EVENTS.name else "count_if(user_id IS NULL)"
            ),
        )
        for name, df in tables.items()
    )
    is_web = f"table_name = '{WEB_EVENTS.name}'"
    expected_web_users = f"if({is_web}, bigint(floor({literal(settings.web_user_share)} * {_ACCOUNT_COUNT_EXPR})), 0)"
    bounds_df = project(
        counts_df,
        "table_name",
        check_name=f"if({is_web}, 'event_volume', 'null_user_id')",
        observed="observed",
        low=f"{settings.min_events_per_user} * {expected_web_users}",
        high=f"{settings.max_events_per_user} * {expected_web_users}",
    )
    return project(bounds_df, "*", passed="observed >= low AND observed <= high")
