"""Data quality checks and drift monitoring queries for the feeds and the feature store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from readerbase.operators import constraints, monitoring, validation
from readerbase.operators.frames import union_all
from readerbase.operators.identity import build_bridge, distinct_user_devices
from readerbase.operators.shares import order_by_size_desc
from readerbase.plans.features import build_feature_store
from readerbase.plans.scoring import load_latest_model
from readerbase.settings import DEFAULTS
from readerbase.sources.feeds import Feeds
from readerbase.sources.schemas import (
    DAILY_FEEDS,
    DEPENDENT_FEEDS,
    EVENT_FEEDS,
    FEEDS,
    IDENTITY_BRIDGE,
    USER_ACCOUNTS,
    WEB_EVENTS,
)
from readerbase.sources.store_schema import MODEL_RUNS, PRIOR_STORE


def check_row_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the constraint violations in the current feed rows, with the offending values.

    Not-null violations are reported only for ``push_subscribers.user_id``, which identity
    stitching can still resolve. Loads also reject nulls in any other required column.
    """
    feeds = Feeds(spark, data_dir)
    splits = {
        table: constraints.split_valid(feeds.current(table), table) for table in FEEDS
    }
    violations = union_all(
        constraints.rule_violations(quarantine, table)
        for table, (_, quarantine) in splits.items()
    )
    is_push_user_id = "table_name = 'push_subscribers' AND column_name = 'user_id'"
    return violations.filter(f"rule <> 'not_null' OR {is_push_user_id}")


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate values that would violate a target table's primary or unique key."""
    feeds = Feeds(spark, data_dir)
    return union_all(
        constraints.find_duplicate_keys(feeds.raw(table), table) for table in FEEDS
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed and identity bridge rows that reference a missing account."""
    feeds = Feeds(spark, data_dir)
    # Duplicate events are identical, so only the few orphan rows need deduplicating.
    tables = {
        table: (
            feeds.raw(table)
            if table in EVENT_FEEDS
            else feeds.current(table, "user_id")
        )
        for table in DEPENDENT_FEEDS
    }
    tables[IDENTITY_BRIDGE] = build_bridge(tables[WEB_EVENTS])
    return constraints.find_orphan_rows(tables, feeds.current(USER_ACCOUNTS, "user_id"))


def orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with no matching account per table, excluding the partly anonymous web events."""
    feeds = Feeds(spark, data_dir)
    child_tables = [
        table for table in (*DEPENDENT_FEEDS, PRIOR_STORE) if table is not WEB_EVENTS
    ]
    tables = {table: feeds.current(table, "user_id") for table in child_tables}
    return constraints.count_orphans(tables, feeds.current(USER_ACCOUNTS, "user_id"))


def check_load_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check web event volume against audience size, and that other feeds' rows have a user ID."""
    feeds = Feeds(spark, data_dir)
    tables = {
        table.name: feeds.current(
            table, table.key if table is WEB_EVENTS else "user_id"
        )
        for table in FEEDS
    }
    return validation.load_totals(tables)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct key counts for each feed, the identity bridge and the feature store."""
    counts = validation.table_row_counts(_keys(Feeds(spark, data_dir)))
    return order_by_size_desc(counts, "row_count", "table_name")


def validate_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the store's row count, completeness and source coverage, with an overall result."""
    feeds = Feeds(spark, data_dir)
    keys = _keys(feeds)
    sources = {name: keys[name] for name in DEFAULTS.quality.coverage_targets}
    return validation.validate_store(PRIOR_STORE.name, feeds.raw(PRIOR_STORE), sources)


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of feature store readers covered by each source, with alerts."""
    return monitoring.feature_coverage(Feeds(spark, data_dir).raw(PRIOR_STORE))


def load_size_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all daily loads, flagging large size changes from the feed's previous load."""
    feeds = Feeds(spark, data_dir)
    return monitoring.load_size_deviation(
        {table.name: feeds.raw(table) for table in DAILY_FEEDS}
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored and rebuilt feature means, alerting when too many features drift."""
    prior_store = Feeds(spark, data_dir).raw(PRIOR_STORE)
    return monitoring.feature_drift(prior_store, build_feature_store(spark, data_dir))


def persona_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored persona distribution with that of the latest approved model."""
    feeds = Feeds(spark, data_dir)
    scorer, readers = load_latest_model(feeds)
    return monitoring.persona_drift(feeds.raw(PRIOR_STORE), scorer.personas(readers))


def run_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all logged runs, flagging those whose quality dropped or runtime more than doubled."""
    return monitoring.run_alerts(Feeds(spark, data_dir).raw(MODEL_RUNS))


def _keys(feeds: Feeds) -> dict[str, DataFrame]:
    keys = {
        table.name: feeds.current(table, table.key) for table in (*FEEDS, PRIOR_STORE)
    }
    devices = (
        distinct_user_devices(feeds.raw(WEB_EVENTS))
        .selectExpr(IDENTITY_BRIDGE.key)
        .distinct()
    )
    return keys | {IDENTITY_BRIDGE.name: devices}
