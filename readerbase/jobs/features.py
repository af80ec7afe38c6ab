"""Build, validate and store a tenant's features."""

from __future__ import annotations

from pyspark.sql import DataFrame

from readerbase.jobs import events
from readerbase.jobs.identity import rebuild_bridge
from readerbase.jobs.merges import upsert_rows
from readerbase.jobs.web_profiles import update_profiles
from readerbase.operators import identity, validation
from readerbase.operators.feature_store import (
    FEATURE_INPUTS,
    build_feature_store,
    upsert_features,
)
from readerbase.settings import DEFAULTS, QualitySettings, Settings
from readerbase.sources.schemas import (
    DEMOGRAPHICS,
    IDENTITY_BRIDGE,
    NEWSLETTER,
    USER_ACCOUNTS,
    WEB_EVENTS,
)
from readerbase.sources.store_schema import FEATURE_STORE
from readerbase.sources.warehouse import Warehouse

COMPUTED_FEATURES = "fresh_features"


def build_features(warehouse: Warehouse, settings: Settings = DEFAULTS) -> DataFrame:
    """Stitch the loaded sources to their accounts and write one feature row per account.

    For a tenant that loads incrementally, web features come from the updated profiles, without
    scanning the stored events.

    Raises ``QualityGateError`` and commits nothing if the row count differs from the number of
    accounts or a feature's null rate is too high.
    """
    sources = {table: warehouse.read(table.name) for table in FEATURE_INPUTS}
    accounts_df = sources[USER_ACCOUNTS]
    bridge_df = warehouse.read(IDENTITY_BRIDGE.name)
    if settings.sources.stitch:
        sources |= {
            WEB_EVENTS: identity.stitch_events(sources[WEB_EVENTS], bridge_df),
            NEWSLETTER: identity.stitch_newsletter(sources[NEWSLETTER], accounts_df),
            DEMOGRAPHICS: identity.stitch_demographics(
                sources[DEMOGRAPHICS], accounts_df
            ),
        }
    with warehouse.atomic():
        use_profiles = settings.sources.incremental and settings.sources.stitch
        web_features_df = update_profiles(warehouse) if use_profiles else None
        computed_df = build_feature_store(
            sources, settings, web_features_df, warehouse.key_partitions
        )
        features_df = warehouse.replace(COMPUTED_FEATURES, computed_df)
        row_counts = validation.table_row_counts(
            {USER_ACCOUNTS.name: accounts_df, COMPUTED_FEATURES: features_df}
        )
        count_checks_df = validation.check_row_counts(
            row_counts, COMPUTED_FEATURES, targets={}, tolerance=0
        )
        completeness_checks_df = validation.check_completeness(
            features_df, minimum=settings.quality.min_completeness
        )
        validation.enforce_checks(count_checks_df.unionByName(completeness_checks_df))
    return features_df


def apply_web_delivery(
    warehouse: Warehouse,
    batch: DataFrame,
    delivery: int | None = None,
    is_slice: bool = False,
) -> None:
    """Append a delivery's new web events without validation, and update the bridge and profiles.

    The writes are atomic and idempotent: replaying a delivery changes no table. Set ``is_slice``
    when the batch is a subset of a much larger feed; it is then staged so that the feed is scanned
    only once.
    """
    with warehouse.atomic():
        if is_slice:
            batch = warehouse.stage(batch)
        events.store_landed(
            warehouse,
            WEB_EVENTS,
            events.prepare_new_events(warehouse, WEB_EVENTS, batch),
        )
        if not warehouse.has(IDENTITY_BRIDGE.name):
            rebuild_bridge(warehouse, warehouse.read(WEB_EVENTS.name))
        update_profiles(warehouse, delivery)


def store_features(
    warehouse: Warehouse, features_df: DataFrame, truncate: bool = False
) -> DataFrame:
    """Upsert ``features_df`` into the feature store and return the store with each row's ``action``.

    Creation timestamps, model columns and other users' rows are preserved, and only partitions that
    contain an upserted row are rewritten. With ``truncate``, the store is emptied first.
    """
    with warehouse.atomic():
        if truncate:
            warehouse.drop(FEATURE_STORE.name)
        warehouse.create(FEATURE_STORE)
        return upsert_rows(
            warehouse, FEATURE_STORE.name, features_df, upsert_features
        )()


def validate_features(
    warehouse: Warehouse,
    settings: QualitySettings = DEFAULTS.quality,
    table: str = FEATURE_STORE.name,
) -> DataFrame:
    """Validate a feature table against the tenant's sources and return every check's result."""
    source_names = {USER_ACCOUNTS.name, *settings.coverage_targets}
    sources = {name: warehouse.read(name) for name in sorted(source_names)}
    return validation.validate_store(table, warehouse.read(table), sources, settings)
