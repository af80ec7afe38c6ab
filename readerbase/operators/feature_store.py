"""Build the feature store by joining seven sources into one 64-column row per account."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from readerbase.functions import literal
from readerbase.operators import features
from readerbase.operators.frames import project
from readerbase.operators.versions import conform_to_schema, upsert
from readerbase.settings import DEFAULTS, Settings
from readerbase.sources.schemas import (
    AFFILIATE_CLICKS,
    DEMOGRAPHICS,
    NEWSLETTER,
    SOCIAL_EVENTS,
    SUBSCRIPTIONS,
    USER_ACCOUNTS,
    WEB_EVENTS,
    Table,
)
from readerbase.sources.store_schema import FEATURE_STORE, MODEL_COLUMNS

# Default days_since_last_visit for users with no visits. Actual values are not capped at this.
NEVER_VISITED_DAYS = 365

# The columns that the build reads from each source.
FEATURE_INPUTS = {
    USER_ACCOUNTS: ("created_at",),
    WEB_EVENTS: (*features.WEB_INPUTS, "page_category"),
    SUBSCRIPTIONS: features.SUBSCRIPTION_INPUTS,
    NEWSLETTER: tuple(NEWSLETTER.columns),
    SOCIAL_EVENTS: features.SOCIAL_INPUTS,
    AFFILIATE_CLICKS: features.COMMERCE_INPUTS,
    DEMOGRAPHICS: tuple(DEMOGRAPHICS.columns),
}


def build_feature_store(
    sources: Mapping[Table, DataFrame],
    settings: Settings = DEFAULTS,
    web: DataFrame | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Build one feature row per account from sources deduplicated by primary key.

    Each source is aggregated to one row per user before it is joined, so the joins have no skew and
    reuse the partitioning of the aggregates. Features default to zero for users missing from a
    source, and the model columns are null. Precomputed ``web`` profiles, if given, replace the web
    events. If the accounts table is bucketed, pass its bucket count as ``buckets``: the other
    sources are repartitioned to match, so the accounts are not shuffled.
    """
    users = project(sources[USER_ACCOUNTS], "user_id", signed_up="date(created_at)")
    for source_features in (
        features.web_profile(sources[WEB_EVENTS]) if web is None else web,
        features.subscription_features(sources[SUBSCRIPTIONS], settings.as_of),
        features.newsletter_features(sources[NEWSLETTER], settings.sources),
        features.social_features(sources[SOCIAL_EVENTS]),
        features.commerce_features(sources[AFFILIATE_CLICKS]),
        features.demographic_features(sources[DEMOGRAPHICS], settings.sources),
    ):
        if buckets:
            source_features = source_features.repartition(buckets, "user_id")
        users = users.join(source_features, "user_id", "left")

    as_of = literal(settings.as_of)
    enriched = project(
        users,
        "*",
        avg_pages_per_session="pageviews_per_session",
        days_since_last_visit=f"coalesce(datediff({as_of}, last_event_date), {NEVER_VISITED_DAYS})",
        account_age_days=f"datediff({as_of}, signed_up)",
        is_new_user="coalesce(total_sessions, 0) = 0",
    )
    return conform_to_schema(enriched, FEATURE_STORE, settings.run_time)


def upsert_features(store: DataFrame, fresh: DataFrame) -> DataFrame:
    """Upsert ``fresh`` into the store, keeping ``created_at``, model columns and unmatched rows."""
    return upsert(
        store, fresh.drop(*MODEL_COLUMNS), "user_id", insert_only=["created_at"]
    )
