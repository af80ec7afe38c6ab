"""Audience selection queries: lookups, advertiser segments, watchlists and random samples."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from readerbase.functions import first_match, literals
from readerbase.modeling import backtest
from readerbase.operators import activation, micro_segments, recommendations, sampling
from readerbase.operators.frames import project
from readerbase.sources.feeds import Feeds
from readerbase.sources.schemas import (
    DEMOGRAPHICS,
    PUSH_SUBSCRIBERS,
    SUBSCRIPTIONS,
    USER_ACCOUNTS,
    USER_REQUESTS,
    WEB_EVENTS,
)
from readerbase.sources.store_schema import MODEL_RUNS, PRIOR_STORE

# The first day of each of the twelve months before the default as-of date.
BACKTEST_CUTOFFS = tuple(
    date(2025 + month // 12, month % 12 + 1, 1) for month in range(5, 17)
)
PANEL_SHARE = 0.35
CAMPAIGN_SHARE = 0.10
# Target sampling rates for the personas that a campaign selects first.
PRIORITY_RATES = {"loyalist": 0.97, "subscription_focused": 0.72}
# The relative sizes of the nine allocation groups.
GROUP_WEIGHTS = (506, 154, 101, 97, 77, 29, 28, 11, 6)
# Personas in weight groups 1 and 2 (all others are in group 3), then platform probabilities by group.
WEIGHT_GROUPS = {
    1: ("loyalist", "sports_focused"),
    2: ("social_engager", "celebrity_entertainment"),
}
PLATFORM_PROBABILITIES = {
    1: {"web_desktop": 0.35, "web_mobile": 0.25, "ios": 0.30, "android": 0.10},
    2: {"web_desktop": 0.20, "web_mobile": 0.45, "ios": 0.20, "android": 0.15},
    3: {"web_desktop": 0.30, "web_mobile": 0.35, "ios": 0.20, "android": 0.15},
}


def persona_batch_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a result for every id in each lookup request, falling back to cold-start rules."""
    feeds = Feeds(spark, data_dir)
    return activation.lookup_personas(feeds.raw(USER_REQUESTS), feeds.raw(PRIOR_STORE))


def discover_micro_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine combinations of persona, interests, newsletters and demographics at 0.5% min support."""
    feeds = Feeds(spark, data_dir)
    store_df = feeds.raw(PRIOR_STORE)
    accounts_df = feeds.current(USER_ACCOUNTS, "user_id")
    return micro_segments.mine_closed_segments(
        micro_segments.reader_traits(store_df, accounts_df)
    )


def advertiser_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select push-enabled sports readers aged 18 to 34 who meet a subscription score threshold."""
    feeds = Feeds(spark, data_dir)
    return activation.build_audience_segment(
        feeds.raw(PRIOR_STORE),
        feeds.current(USER_ACCOUNTS, "user_id"),
        feeds.current(DEMOGRAPHICS),
        feeds.current(PUSH_SUBSCRIBERS, "user_id", "push_opted_in", "push_is_active"),
        persona="sports_focused",
        age_ranges=["age_18_24", "age_25_34"],
        min_score=0.40,
    )


def churn_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paying readers due to renew within 30 days, highest churn risk first."""
    feeds = Feeds(spark, data_dir)
    subscriptions_df = feeds.current(
        SUBSCRIPTIONS, "user_id", "status", "amount", "next_billing_date"
    )
    return activation.churn_watchlist(feeds.raw(PRIOR_STORE), subscriptions_df)


def churn_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report subsequent cancellations by churn score decile for each month of the past year."""
    source_dfs = map(
        Feeds(spark, data_dir).raw, (SUBSCRIPTIONS, WEB_EVENTS, MODEL_RUNS)
    )
    return backtest.churn_backtest(*source_dfs, BACKTEST_CUTOFFS)


def newsletter_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each newsletter recipient's top five unread pages by popularity in their persona."""
    source_dfs = map(
        Feeds(spark, data_dir).raw, (WEB_EVENTS, PRIOR_STORE, USER_ACCOUNTS)
    )
    return recommendations.newsletter_picks(*source_dfs)


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all accounts, flagging a reproducible sample of exactly 35%."""
    accounts_df = Feeds(spark, data_dir).current(USER_ACCOUNTS, "user_id")
    return sampling.sample_exact(accounts_df, "user_id", PANEL_SHARE)


def sample_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored readers, flagging a 10% campaign sample that favours priority personas."""
    readers_df = Feeds(spark, data_dir).current(PRIOR_STORE, "persona_label")
    sampled_df = sampling.sample_quota(
        readers_df, "user_id", "persona_label", PRIORITY_RATES, CAMPAIGN_SHARE
    )
    return sampled_df.drop("persona_label")


def allocate_proportional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly allocate accounts to nine groups with exact sizes proportional to their weights."""
    accounts_df = Feeds(spark, data_dir).current(USER_ACCOUNTS, "user_id")
    return sampling.allocate_proportional(accounts_df, "user_id", GROUP_WEIGHTS)


def assign_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stored reader a random campaign platform using per-persona probabilities."""
    cases = [
        (f"persona_label IN ({literals(personas)})", group)
        for group, personas in WEIGHT_GROUPS.items()
    ]
    store_df = Feeds(spark, data_dir).raw(PRIOR_STORE)
    readers_df = project(store_df, "user_id", weight_group=first_match(cases, 3))
    return sampling.assign_weighted(
        readers_df, "user_id", "weight_group", PLATFORM_PROBABILITIES, "platform"
    )
