"""Per-user features from each source.

Each feature function takes a source deduplicated by primary key and returns one row per non-null
user id, whether or not the account exists. The ``*_INPUTS`` tuples list the columns each one reads.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from readerbase.functions import checked, clamp, literal, ordinal, ratio
from readerbase.operators.enrichment import with_email_tier, with_newsletter_rollup
from readerbase.operators.frames import aggregate, project
from readerbase.operators.versions import max_row_per_key
from readerbase.settings import DEFAULTS, SourceSettings
from readerbase.sources.schemas import AGE_RANGES, INCOME_RANGES, NEWSLETTERS, RATE_TYPE
from readerbase.sources.store_schema import FEATURE_TYPES, SECTIONS

AFFINITY_INPUTS = ("user_id", "page_category")
WEB_INPUTS = (
    "user_id",
    "session_id",
    "event_date",
    "device_category",
    "engagement_time_msec",
    "is_bounce",
)
SUBSCRIPTION_INPUTS = (
    "user_id",
    "status",
    "amount",
    "billing_cycle_count",
    "next_billing_date",
)
SOCIAL_INPUTS = ("user_id", "event_type")
COMMERCE_INPUTS = ("user_id", "advertiser_id", "converted", "transaction_amount")

# Social event type -> (count feature name, weight in the engagement score).
SOCIAL_ACTIONS = {
    "comment": ("total_comments", 3),
    "like": ("total_likes_given", 1),
    "share": ("total_shares", 2),
}

_COMMERCE_SUMS = {name: f"sum({name})" for name in ("clicks", "sales", "revenue")}
_WEB_COUNTS = {
    "events": "count(*)",
    "engagement_msec": "sum(engagement_time_msec)",
    "on_mobile": "count_if(device_category = 'mobile')",
    "on_desktop": "count_if(device_category = 'desktop')",
}
_SECTION_COUNTS = {
    f"in_{name}": f"count_if(page_category = '{name}')" for name in SECTIONS
}
_SECTION_SHARES = {
    f"ratio_{name}": ratio(f"in_{name}", "events", RATE_TYPE) for name in SECTIONS
}


def _with_overflow_checks(**feature_exprs: str) -> dict[str, str]:
    """Wrap unbounded features so that overflow raises an error naming the feature and the user."""
    return {
        name: checked(expr, FEATURE_TYPES[name], f"'{name} of user ' || user_id")
        for name, expr in feature_exprs.items()
    }


_WEB_BEHAVIOUR_EXPRS = {
    **_with_overflow_checks(
        total_sessions="sessions", total_pageviews="events", active_days="days"
    ),
    "avg_session_duration": ratio("engagement_msec * 0.001", "events", "decimal(10,2)"),
    **_with_overflow_checks(
        pageviews_per_session=ratio("events", "sessions", "decimal(24,4)")
    ),
    **_with_overflow_checks(
        bounce_rate=ratio("bounced_sessions", "sessions", RATE_TYPE)
    ),
    "mobile_ratio": ratio("on_mobile", "events", RATE_TYPE),
    "desktop_ratio": ratio("on_desktop", "events", RATE_TYPE),
    "last_event_date": "last_day",
}
# The additive counts for a user's web profile, and the feature expressions computed from their sums
# and from ``sessions``, ``bounced_sessions``, ``days`` and ``last_day``.
PROFILE_COUNTS = _WEB_COUNTS | _SECTION_COUNTS
WEB_PROFILE_EXPRS = _WEB_BEHAVIOUR_EXPRS | _SECTION_SHARES


def web_features(events: DataFrame) -> DataFrame:
    """Compute session, page depth, engagement, bounce, device and last-visit features.

    Every event counts as a pageview regardless of its name. ``avg_session_duration`` is the mean
    engagement time per event in seconds. A session is a bounce if any event has ``is_bounce`` set.
    """
    return project(_aggregate_web_totals(events), "user_id", **_WEB_BEHAVIOUR_EXPRS)


def content_affinity(events: DataFrame) -> DataFrame:
    """Compute each user's event share per section. Other categories count only toward the total."""
    signed_in = events.filter("user_id IS NOT NULL")
    totals = aggregate(signed_in, "user_id", events="count(*)", **_SECTION_COUNTS)
    return project(totals, "user_id", **_SECTION_SHARES)


def web_profile(events: DataFrame) -> DataFrame:
    """Compute ``web_features`` and ``content_affinity`` in a single pass over the events."""
    totals = _aggregate_web_totals(events, **_SECTION_COUNTS)
    return project(totals, "user_id", **WEB_PROFILE_EXPRS)


def stitching_gains(stitched_events: DataFrame) -> DataFrame:
    """Compute ``web_features`` plus counts of the events and sessions added by stitching."""
    totals = _aggregate_web_totals(
        stitched_events,
        session_traits={"gained": "bool_and(resolution = 'stitched')"},
        recovered="count_if(resolution = 'stitched')",
    )
    gain_exprs = {"stitched_events": "recovered", "sessions_gained": "gained_sessions"}
    return project(totals, "user_id", **_WEB_BEHAVIOUR_EXPRS, **gain_exprs)


def _aggregate_web_totals(
    events: DataFrame, session_traits: dict[str, str] | None = None, **extra_counts: str
) -> DataFrame:
    """Aggregate additive counts, distinct days and distinct sessions with each trait, per user.

    The first stage groups events by (user, session) and by (user, 64-day span) in one aggregation,
    and the second rolls those groups up per user. Each span holds the counts and a bitmap of active
    days. This spreads a very active account across many tasks and avoids collecting sets of ids.
    """
    count_exprs = _WEB_COUNTS | extra_counts
    trait_exprs = {"bounced": "bool_or(is_bounce)", **(session_traits or {})}
    span_exprs = count_exprs | {
        "day_bits": "bit_or(shiftleft(1L, unix_date(event_date) & 63))",
        "last_day": "max(event_date)",
    }
    partial_totals = aggregate(
        project(
            events.filter("user_id IS NOT NULL"),
            "*",
            is_span="explode(array(true, false))",
        ),
        "user_id",
        "if(is_span, NULL, session_id) AS session_id",
        "if(is_span, shiftright(unix_date(event_date), 6), NULL) AS span",
        **{name: f"{expr} FILTER (WHERE is_span)" for name, expr in span_exprs.items()},
        **trait_exprs,
    )
    return aggregate(
        partial_totals,
        "user_id",
        sessions="count(session_id)",
        days="coalesce(sum(bit_count(day_bits)), 0)",
        last_day="max(last_day)",
        **{name: f"sum({name})" for name in count_exprs},
        **{
            f"{name}_sessions": f"count(session_id) FILTER (WHERE {name})"
            for name in trait_exprs
        },
    )


def subscription_features(
    subscriptions: DataFrame, as_of: date = DEFAULTS.as_of
) -> DataFrame:
    """Compute status, price, tenure and days to renewal, each a max over the user's subscriptions.

    ``days_until_renewal`` is negative for an overdue user unless another subscription raises it.
    """
    days_left = f"coalesce(datediff(next_billing_date, {literal(as_of)}), 0)"
    return aggregate(
        subscriptions.filter("user_id IS NOT NULL"),
        "user_id",
        has_subscription="bool_or(status = 'active')",
        **_with_overflow_checks(
            subscription_amount="max(if(status = 'active', amount, 0))"
        ),
        total_billing_cycles="max(billing_cycle_count)",
        days_until_renewal=f"max(if(status IN ('active', 'past_due'), {days_left}, 0))",
    )


def latest_active_subscription(subscriptions: DataFrame) -> DataFrame:
    """Return each user's most recently started active subscription and number of active ones."""
    columns = "subscription_id, plan_id, amount, billing_cycle_count, next_billing_date, started_at"
    latest = aggregate(
        subscriptions.filter("status = 'active'"),
        "user_id",
        latest=f"max_by(struct({columns}), struct(started_at, subscription_id))",
        active_subscriptions="count(*)",
    )
    return latest.selectExpr("user_id", "latest.*", "active_subscriptions")


def newsletter_features(
    profiles: DataFrame, settings: SourceSettings = DEFAULTS.sources
) -> DataFrame:
    """Compute email engagement and newsletter flags from each user's last synced profile."""
    rates = ("open_rate", "click_through_rate")
    resolved = profiles.filter("user_id IS NOT NULL")
    latest = max_row_per_key(
        resolved, "user_id", "last_synced_at, record_id", rates + NEWSLETTERS
    )
    return with_newsletter_rollup(with_email_tier(latest, settings)).selectExpr(
        "user_id",
        "newsletter_count",
        *(f"CAST({clamp(rate, 0, 1)} AS {RATE_TYPE}) AS {rate}" for rate in rates),
        "email_engagement_score",
        *NEWSLETTERS,
    )


def social_features(social_events: DataFrame) -> DataFrame:
    """Count each user's comments, likes and shares, and compute their weighted sum."""
    count_exprs, score_terms = {}, []
    for event_type, (feature, weight) in SOCIAL_ACTIONS.items():
        count_exprs[feature] = f"count_if(event_type = '{event_type}')"
        score_terms.append(f"{weight} * {count_exprs[feature]}")
    feature_exprs = _with_overflow_checks(
        **count_exprs, social_engagement_score=" + ".join(score_terms)
    )
    return aggregate(
        social_events.filter("user_id IS NOT NULL"), "user_id", **feature_exprs
    )


def commerce_features(clicks: DataFrame) -> DataFrame:
    """Compute affiliate clicks, sales, conversion and revenue (all amounts, including refunds)."""
    return commerce_from_totals(commerce_totals(clicks))


def commerce_totals(clicks: DataFrame) -> DataFrame:
    """Aggregate clicks, sales and revenue per user and advertiser; additive across batches."""
    return aggregate(
        clicks.filter("user_id IS NOT NULL"),
        "user_id",
        "advertiser_id",
        clicks="count(*)",
        sales="count_if(converted)",
        revenue="sum(transaction_amount)",
    )


def sum_commerce_totals(totals: DataFrame) -> DataFrame:
    """Sum the ``commerce_totals`` of several batches into one row per user and advertiser."""
    return aggregate(totals, "user_id", "advertiser_id", **_COMMERCE_SUMS)


def commerce_from_totals(advertiser_totals: DataFrame) -> DataFrame:
    """Derive ``commerce_features`` from the output of ``commerce_totals``."""
    user_totals = aggregate(
        advertiser_totals,
        "user_id",
        **_COMMERCE_SUMS,
        advertisers="count(advertiser_id)",
    )
    feature_exprs = _with_overflow_checks(
        total_affiliate_clicks="clicks",
        total_transactions="sales",
        total_revenue_generated="revenue",
        conversion_rate=ratio("sales", "clicks", RATE_TYPE),
        avg_transaction_value=ratio("revenue", "sales", "decimal(22,2)"),
        unique_advertisers_clicked="advertisers",
    )
    return project(user_totals, "user_id", **feature_exprs)


def demographic_features(
    matches: DataFrame, settings: SourceSettings = DEFAULTS.sources
) -> DataFrame:
    """Encode age, income and children from each user's highest-confidence eligible match."""
    eligible = matches.filter(
        f"user_id IS NOT NULL AND match_confidence >= {literal(settings.min_match_confidence)}"
    )
    attributes = ("age_range", "income_range", "has_children")
    return project(
        max_row_per_key(eligible, "user_id", "match_confidence, demo_id", attributes),
        "user_id",
        age_score=ordinal("age_range", AGE_RANGES),
        income_score=ordinal("income_range", INCOME_RANGES),
        has_children="coalesce(has_children, false)",
    )
