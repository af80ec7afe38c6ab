"""Reporting queries over the feeds and the feature store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from readerbase.operators import audience_reports, source_reports
from readerbase.sources.feeds import Feeds
from readerbase.sources.schemas import (
    AFFILIATE_CLICKS,
    DEMOGRAPHICS,
    NEWSLETTER,
    PUSH_SUBSCRIBERS,
    SOCIAL_EVENTS,
    SUBSCRIPTIONS,
    USER_ACCOUNTS,
    WEB_EVENTS,
)
from readerbase.sources.store_schema import PRIOR_STORE


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize accounts: count, distinct emails, age, sign-up date range and registrations."""
    columns = ("email", "account_age_days", "is_registered", "created_at")
    return source_reports.user_summary(
        Feeds(spark, data_dir).current(USER_ACCOUNTS, *columns)
    )


def web_traffic_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down web traffic by event name, by device and by page category."""
    columns = ("user_pseudo_id", *source_reports.TRAFFIC_DIMENSIONS)
    return source_reports.traffic_breakdown(
        Feeds(spark, data_dir).current(WEB_EVENTS, *columns)
    )


def top_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent web event names."""
    events = Feeds(spark, data_dir).current(WEB_EVENTS, "user_pseudo_id", "event_name")
    return source_reports.top_events(events)


def activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices per event volume bucket."""
    events = Feeds(spark, data_dir).current(WEB_EVENTS, "user_pseudo_id")
    return source_reports.activity_histogram(events)


def subscription_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize subscription counts, prices and billing tenure by status and plan."""
    columns = ("status", "plan_id", "amount", "billing_cycle_count")
    subscriptions = Feeds(spark, data_dir).current(SUBSCRIPTIONS, *columns)
    return source_reports.subscription_summary(subscriptions)


def payment_method_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscriptions by payment method."""
    subscriptions = Feeds(spark, data_dir).current(SUBSCRIPTIONS, "payment_method")
    return source_reports.payment_method_breakdown(subscriptions)


def email_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the email profile count and mean rates per engagement tier."""
    return source_reports.email_tier_summary(Feeds(spark, data_dir).current(NEWSLETTER))


def newsletter_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the subscribers to each of the ten newsletters."""
    return source_reports.newsletter_popularity(
        Feeds(spark, data_dir).current(NEWSLETTER)
    )


def push_platform_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and active push subscriber counts and mean opens per platform."""
    columns = ("platform", "push_is_active", "push_open_count")
    subscribers = Feeds(spark, data_dir).current(PUSH_SUBSCRIBERS, *columns)
    return source_reports.push_platform_summary(subscribers)


def social_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count social events and distinct users per event type."""
    events = Feeds(spark, data_dir).current(SOCIAL_EVENTS, "user_id", "event_type")
    return source_reports.social_breakdown(events)


def social_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readers who comment, like or share, and summarize their activity."""
    events = Feeds(spark, data_dir).current(SOCIAL_EVENTS, "user_id")
    return source_reports.social_user_summary(events)


def commerce_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize affiliate clicks, spend and conversion per product category."""
    columns = ("user_id", "product_category", "converted", "transaction_amount")
    clicks = Feeds(spark, data_dir).current(AFFILIATE_CLICKS, *columns)
    return source_reports.commerce_category_summary(clicks)


def demographic_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate third-party demographic matches by age and income range."""
    return source_reports.demographic_crosstab(
        Feeds(spark, data_dir).current(DEMOGRAPHICS)
    )


def confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count third-party demographic matches per confidence bucket."""
    return source_reports.confidence_histogram(
        Feeds(spark, data_dir).current(DEMOGRAPHICS)
    )


def persona_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and share of each stored persona."""
    return audience_reports.persona_distribution(
        Feeds(spark, data_dir).raw(PRIOR_STORE)
    )


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each stored cluster, flagging undersized clusters."""
    return audience_reports.cluster_sizes(Feeds(spark, data_dir).raw(PRIOR_STORE))


def bounce_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readers per bounce rate bucket."""
    return audience_reports.bounce_histogram(Feeds(spark, data_dir).raw(PRIOR_STORE))


def propensity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range and mean of the three stored propensity scores."""
    return audience_reports.propensity_summary(Feeds(spark, data_dir).raw(PRIOR_STORE))


def affinity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audience's mean affinity for each content section."""
    return audience_reports.affinity_summary(Feeds(spark, data_dir).raw(PRIOR_STORE))


def persona_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored persona's mean scores and key behavioural features."""
    return audience_reports.persona_profile(Feeds(spark, data_dir).raw(PRIOR_STORE))


def top_loyalists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten readers in the ``loyalist`` persona with the most sessions."""
    return audience_reports.top_users(
        Feeds(spark, data_dir).raw(PRIOR_STORE), "loyalist"
    )


def approx_feature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each model feature per persona, since means hide heavy tails."""
    return audience_reports.feature_percentiles(Feeds(spark, data_dir).raw(PRIOR_STORE))


def approx_persona_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ad inventory as distinct devices and readers per persona, section and month."""
    feeds = Feeds(spark, data_dir)
    return audience_reports.persona_reach(feeds.raw(WEB_EVENTS), feeds.raw(PRIOR_STORE))
