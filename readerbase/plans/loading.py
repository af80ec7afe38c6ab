"""Queries that run the load jobs on the feeds and return the resulting tables or reports."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from readerbase.functions import literal
from readerbase.jobs import erase, refresh, tenants
from readerbase.jobs.features import build_features, store_features
from readerbase.jobs.identity import DEVICE_SIGHTINGS, rebuild_bridge
from readerbase.jobs.ingest import ingest_export
from readerbase.jobs.load import load_increment, load_sources, reload_tables
from readerbase.jobs.records import export_records
from readerbase.operators.frames import union_all
from readerbase.plans.trial import (
    PREVIOUS_RUN_TIME,
    WeeklyDelivery,
    split_at_previous_run,
    create_seeded_warehouse,
)
from readerbase.session import run_concurrently
from readerbase.settings import DEFAULTS, Settings
from readerbase.sources import schemas
from readerbase.sources.exports import AFFILIATE_EXPORT, WEB_EXPORT, ExportFormat
from readerbase.sources.feeds import Feeds
from readerbase.sources.landing import (
    EXPORT_LINES,
    write_archive_to_landing,
    read_lines,
)
from readerbase.sources.scratch import materialize, new_scratch_path
from readerbase.sources.store_schema import PRIOR_STORE
from readerbase.sources.warehouse import DEFAULT_TENANT, Warehouse

TRIAL_TENANTS = (DEFAULT_TENANT, "second")
_AUDIT_COLUMNS = ("created_at", "updated_at")


def load_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all eight feeds, enforcing table constraints, and return a row reconciliation report."""
    return load_sources(Feeds(spark, data_dir), Warehouse.scratch(spark))


def incremental_load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load event feeds up to last week, resume from the high-water marks, and report by day."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)

    def run_initial_load(table: schemas.Table) -> None:
        refresh.append_new_events(
            warehouse, table, split_at_previous_run(feeds.raw(table))[0]
        )

    def run_incremental_load(table: schemas.Table) -> DataFrame:
        return refresh.load_new_events(warehouse, table, feeds.raw(table))

    for load_fn in (run_initial_load, run_incremental_load):
        with warehouse.atomic():
            reports = run_concurrently(spark, load_fn, schemas.EVENT_FEEDS)
    return union_all(reports)


def merge_user_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge this week's account changes into last week's table and return the result."""
    warehouse = Warehouse.scratch(spark)
    history_df, batch_df = split_at_previous_run(
        Feeds(spark, data_dir).raw(schemas.USER_ACCOUNTS), arrival="updated_at"
    )
    refresh.merge_accounts(warehouse, history_df)
    return refresh.merge_accounts(warehouse, batch_df)


def merge_subscription_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge this week's billing changes into the subscriptions table, ignoring stale versions."""
    warehouse = Warehouse.scratch(spark)
    history_df, batch_df = split_at_previous_run(
        Feeds(spark, data_dir).raw(schemas.SUBSCRIPTIONS)
    )
    refresh.merge_subscriptions(warehouse, history_df)
    return refresh.merge_subscriptions(warehouse, batch_df)


def merge_push_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge this week's push subscriber changes, matching them to accounts by external id."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    accounts_df = feeds.current(schemas.USER_ACCOUNTS, "user_id")
    history_df, batch_df = split_at_previous_run(feeds.raw(schemas.PUSH_SUBSCRIBERS))
    refresh.merge_push_subscribers(warehouse, history_df, accounts_df)
    return refresh.merge_push_subscribers(warehouse, batch_df, accounts_df)


def refresh_newsletter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the weekly email snapshot, resolve it to accounts and classify it by engagement."""
    feeds = Feeds(spark, data_dir)
    snapshot_df = feeds.raw(schemas.NEWSLETTER)
    accounts_df = feeds.current(schemas.USER_ACCOUNTS, "email")
    stored_df = refresh.refresh_newsletter(
        Warehouse.scratch(spark), snapshot_df, accounts_df
    )
    return stored_df.drop(*schemas.NEWSLETTERS, "last_synced_at", *_AUDIT_COLUMNS)


def refresh_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the monthly match file, resolve it to accounts and null out low-confidence matches."""
    feeds = Feeds(spark, data_dir)
    matches_df = feeds.raw(schemas.DEMOGRAPHICS)
    accounts_df = feeds.current(schemas.USER_ACCOUNTS, "email")
    stored_df = refresh.refresh_demographics(
        Warehouse.scratch(spark), matches_df, accounts_df
    )
    return stored_df.drop(*_AUDIT_COLUMNS)


def ingest_web_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new JSON web events into a date-partitioned table and return each line's outcome."""
    feeds = Feeds(spark, data_dir)
    lines_df = _landed(feeds, WEB_EXPORT)
    history_df = feeds.raw(schemas.WEB_EVENTS)
    accounts_df = feeds.current(schemas.USER_ACCOUNTS, "user_id")
    return ingest_export(
        Warehouse.scratch(spark), WEB_EXPORT, lines_df, accounts_df, history_df
    ).lines


def ingest_affiliate_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new CSV clicks into a copy of the clicks table and return each line's outcome."""
    feeds = Feeds(spark, data_dir)
    warehouse = create_seeded_warehouse(
        feeds, {schemas.AFFILIATE_CLICKS: schemas.AFFILIATE_CLICKS}
    )
    lines_df = _landed(feeds, AFFILIATE_EXPORT)
    accounts_df = feeds.current(schemas.USER_ACCOUNTS, "user_id")
    return ingest_export(warehouse, AFFILIATE_EXPORT, lines_df, accounts_df).lines


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the effect of erasure requests on copies of the feeds, bridge and feature store."""
    feeds = Feeds(spark, data_dir)
    warehouse = create_seeded_warehouse(
        feeds, {table: table for table in (*schemas.FEEDS, PRIOR_STORE)}
    )
    rebuild_bridge(warehouse, feeds.raw(schemas.WEB_EVENTS))
    requested_ids_df = erase.get_requested_user_ids(feeds.raw(schemas.USER_REQUESTS))
    return erase.erase_users(warehouse, requested_ids_df).filter(
        f"table_name <> '{DEVICE_SIGHTINGS}'"
    )


def erasure_safe_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit a tenant's source tables after a load, an ingest, an erasure and a replay of the inputs.

    After the erasure, no table contains a requested user id, and later stages change no metrics.
    """
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    requested_ids_df = erase.get_requested_user_ids(feeds.raw(schemas.USER_REQUESTS))
    requested_ids_df = materialize(
        requested_ids_df.filter("user_id IS NOT NULL").distinct()
    )
    exports = (WEB_EXPORT, AFFILIATE_EXPORT)
    landed_dfs = run_concurrently(spark, partial(_landed, feeds), exports)

    def ingest_exports() -> None:
        for export, lines_df in zip(exports, landed_dfs):
            ingest_export(
                warehouse, export, lines_df, warehouse.read(schemas.USER_ACCOUNTS.name)
            )

    stages = {
        "load": partial(reload_tables, feeds, warehouse),
        "ingest": ingest_exports,
        "erase": partial(erase.erase_users, warehouse, requested_ids_df),
        "refresh": partial(load_increment, feeds, warehouse),
        "reload": partial(reload_tables, feeds, warehouse),
        "replay": ingest_exports,
    }
    snapshots = {}
    for stage, job in stages.items():
        job()
        snapshots |= {
            (stage, table.name): warehouse.read(table.name) for table in schemas.FEEDS
        }
    return erase.audit_erasure(snapshots, requested_ids_df)


def provision_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize two tenants' SQL tables when created, loaded as of last week, and one is reloaded."""
    root = new_scratch_path(spark, "warehouse")
    prefix = f"trial_{uuid4().hex[:8]}_"
    warehouses = [Warehouse(spark, root, tenant) for tenant in TRIAL_TENANTS]
    namespaces = {
        warehouse.tenant: tenants.provision(warehouse, prefix)
        for warehouse in warehouses
    }

    def load_tenant(feeds: Feeds, as_of: date, warehouse: Warehouse) -> None:
        settings = Settings(as_of, sources=replace(DEFAULTS.sources, stitch=False))
        with warehouse.atomic():
            reload_tables(feeds, warehouse, truncate=True)
            store_features(
                warehouse, build_features(warehouse, settings), truncate=True
            )

    def summarize_stage(stage: str) -> DataFrame:
        return union_all(
            tenants.summarize_tables(spark, namespace).selectExpr(
                f"{literal(stage)} AS stage", f"{literal(tenant)} AS tenant", "*"
            )
            for tenant, namespace in namespaces.items()
        )

    created_df = summarize_stage("created")
    last_week_feeds = WeeklyDelivery(spark, data_dir, latest=False)
    run_concurrently(
        spark,
        partial(load_tenant, last_week_feeds, PREVIOUS_RUN_TIME.date()),
        warehouses,
    )
    loaded_df = summarize_stage("loaded")
    load_tenant(Feeds(spark, data_dir), DEFAULTS.as_of, warehouses[0])
    return union_all([created_df, loaded_df, summarize_stage("reloaded")])


def export_reader_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all stored records for the readers who have requested erasure."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)

    def load_table(table: schemas.Table) -> None:
        if table is schemas.IDENTITY_BRIDGE:
            rebuild_bridge(warehouse, feeds.raw(schemas.WEB_EVENTS))
        elif table in schemas.EVENT_FEEDS:
            refresh.append_new_events(warehouse, table, feeds.raw(table))
        else:
            warehouse.replace(table.name, feeds.current(table))

    with warehouse.atomic():
        run_concurrently(
            spark, load_table, (*schemas.FEEDS, PRIOR_STORE, schemas.IDENTITY_BRIDGE)
        )
    return export_records(
        warehouse, erase.get_requested_user_ids(feeds.raw(schemas.USER_REQUESTS))
    )


def _landed(feeds: Feeds, export: ExportFormat) -> DataFrame:
    """Restore an export's archived files to a landing directory and read their lines."""
    landing_dir = new_scratch_path(feeds.spark, "landing")
    write_archive_to_landing(
        feeds.raw(EXPORT_LINES).filter(f"feed = {literal(export.feed)}"), landing_dir
    )
    return read_lines(feeds.spark, landing_dir)
