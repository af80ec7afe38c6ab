"""Summary reports on the source tables. Inputs must have one row per primary key.

Categories are not normalized and nulls form their own group, so dirty values stay visible in the
reports. Means and percentages are computed exactly and rounded half away from zero.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc

from readerbase.functions import first_match, literals, mean, percent
from readerbase.operators.enrichment import with_email_tier, with_newsletter_rollup
from readerbase.operators.frames import aggregate, project
from readerbase.operators.shares import (
    order_by_size_desc,
    top_k_rows,
    with_percent,
    with_total,
)
from readerbase.settings import DEFAULTS, SourceSettings
from readerbase.sources.schemas import MONEY_TYPE, NEWSLETTERS

TRAFFIC_DIMENSIONS = ("event_name", "device_category", "page_category")
# Inclusive lower bound of each events-per-device histogram bucket.
ACTIVITY_BANDS = (0, 50, 100, 200, 500)


def user_summary(accounts: DataFrame) -> DataFrame:
    """Summarize accounts in one row. Mean age uses the source's ``account_age_days`` column."""
    return aggregate(
        accounts,
        total_users="count(*)",
        unique_emails="count(DISTINCT email)",
        avg_account_age_days=mean("account_age_days", "bigint"),
        earliest_signup="min(date(created_at))",
        latest_signup="max(date(created_at))",
        registered_users="count_if(is_registered)",
    )


def traffic_breakdown(
    events: DataFrame, dimensions: Sequence[str] = TRAFFIC_DIMENSIONS
) -> DataFrame:
    """Return the event count, distinct devices and traffic share for each dimension value."""
    stack_args = ", ".join(f"'{name}', {name}" for name in dimensions)
    unpivoted = events.selectExpr(
        "user_pseudo_id",
        f"stack({len(dimensions)}, {stack_args}) AS (dimension, dimension_value)",
    )
    groups = with_total(
        _aggregate_traffic(unpivoted, "dimension", "dimension_value"), "event_count"
    )
    # The total counts every event once per dimension.
    share = percent(f"event_count * {len(dimensions)}", "total")
    report = project(groups, "* EXCEPT (total)", pct=share)
    return report.orderBy(
        "dimension", desc("event_count"), asc_nulls_last("dimension_value")
    )


def top_events(events: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent event names with their distinct device counts."""
    return top_k_rows(
        _aggregate_traffic(events, "event_name"), k, desc("event_count"), "event_name"
    )


def _aggregate_traffic(events: DataFrame, *keys: str) -> DataFrame:
    device_count = "count(DISTINCT user_pseudo_id)"
    return aggregate(events, *keys, event_count="count(*)", unique_users=device_count)


def activity_histogram(
    events: DataFrame, bounds: Sequence[int] = ACTIVITY_BANDS
) -> DataFrame:
    """Count devices per event-volume bucket. Empty buckets are omitted."""
    labels = [f"{low}-{high - 1}" for low, high in pairwise(bounds)] + [
        f"{bounds[-1]}+"
    ]
    branches = [
        (f"events < {high}", position)
        for position, high in enumerate(bounds[1:], start=1)
    ]
    devices = aggregate(events, "user_pseudo_id", events="count(*)")
    bucket = f"{first_match(branches, len(bounds))} AS bucket_order"
    label = f"elt(bucket_order, {literals(labels)}) AS events_bucket"
    counts = aggregate(devices, bucket, user_count="count(*)")
    return counts.selectExpr(label, "*").orderBy("bucket_order")


def subscription_summary(subscriptions: DataFrame) -> DataFrame:
    """Summarize subscription counts, prices and billing tenure by status and plan."""
    plans = aggregate(
        subscriptions,
        "status",
        "plan_id",
        subscriptions="count(*)",
        avg_amount=mean("amount", MONEY_TYPE),
        min_amount="min(amount)",
        max_amount="max(amount)",
        avg_billing_cycles=mean("billing_cycle_count", "bigint"),
    )
    return order_by_size_desc(plans, "subscriptions", "status", "plan_id")


def payment_method_breakdown(subscriptions: DataFrame) -> DataFrame:
    """Return the count and percentage of subscriptions per payment method."""
    methods = aggregate(subscriptions, "payment_method", subscriptions="count(*)")
    return order_by_size_desc(
        with_percent(methods, "subscriptions"), "subscriptions", "payment_method"
    )


def email_tier_summary(
    profiles: DataFrame, settings: SourceSettings = DEFAULTS.sources
) -> DataFrame:
    """Summarize email profiles, mean rates and newsletter subscriptions per engagement tier."""
    tiers = aggregate(
        with_newsletter_rollup(with_email_tier(profiles, settings)),
        "engagement_tier",
        users="count(*)",
        avg_open_rate=mean("open_rate", "decimal(5,3)"),
        avg_click_rate=mean("click_through_rate", "decimal(5,3)"),
        avg_newsletters_subscribed=mean("newsletter_count", "bigint"),
    )
    return order_by_size_desc(tiers, "avg_open_rate", "engagement_tier")


def newsletter_popularity(profiles: DataFrame) -> DataFrame:
    """Return one row with the subscriber count of each newsletter."""
    titles = {
        flag.removeprefix("nl_").removesuffix("_daily"): flag for flag in NEWSLETTERS
    }
    return aggregate(
        profiles, **{title: f"count_if({flag})" for title, flag in titles.items()}
    )


def push_platform_summary(subscribers: DataFrame) -> DataFrame:
    """Summarize total and active push subscribers and mean opens per platform."""
    platforms = aggregate(
        subscribers,
        "platform",
        subscribers="count(*)",
        active="count_if(push_is_active)",
        avg_push_open_count=mean("push_open_count", "decimal(11,1)"),
    )
    return order_by_size_desc(
        with_percent(platforms, "subscribers"), "subscribers", "platform"
    )


def social_breakdown(social_events: DataFrame) -> DataFrame:
    """Count social events and distinct users per event type."""
    event_types = aggregate(
        social_events,
        "event_type",
        event_count="count(*)",
        unique_users="count(DISTINCT user_id)",
    )
    report = with_percent(event_types, "event_count", after="unique_users")
    return order_by_size_desc(report, "event_count", "event_type")


def social_user_summary(social_events: DataFrame) -> DataFrame:
    """Return one row with the number of social users and their mean and maximum event counts."""
    return aggregate(
        aggregate(social_events, "user_id", events="count(*)"),
        social_users="count(*)",
        avg_events_per_user=mean("events", "bigint"),
        max_events_per_user="max(events)",
    )


def commerce_category_summary(clicks: DataFrame) -> DataFrame:
    """Summarize clicks, distinct users, mean amount and conversions per product category."""
    categories = aggregate(
        clicks,
        "product_category",
        clicks="count(*)",
        unique_users="count(DISTINCT user_id)",
        avg_revenue=mean("transaction_amount", MONEY_TYPE),
        conversions="count_if(converted)",
        conversion_rate_pct=percent("count_if(converted)", "count(*)"),
    )
    return order_by_size_desc(categories, "clicks", "product_category")


def demographic_crosstab(matches: DataFrame) -> DataFrame:
    """Count third-party matches by age and income range, including low-confidence matches."""
    cells = aggregate(
        matches,
        "age_range",
        "income_range",
        users="count(*)",
        has_children_count="count_if(has_children)",
    )
    return order_by_size_desc(
        with_percent(cells, "users"), "users", "age_range", "income_range"
    )


def confidence_histogram(matches: DataFrame) -> DataFrame:
    """Count matches per confidence bucket: high, above threshold, or excluded from modelling."""
    bucket = first_match(
        [
            ("match_confidence >= 0.90", "0.90-1.00 (high)"),
            ("match_confidence >= 0.70", "0.70-0.89 (above threshold)"),
        ],
        "below 0.70 (excluded from ML)",
    )
    counts = aggregate(matches, f"{bucket} AS confidence_bucket", records="count(*)")
    return with_percent(counts, "records").orderBy("confidence_bucket")
