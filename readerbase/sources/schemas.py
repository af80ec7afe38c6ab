"""Schemas, constraints and delivery modes of the eight reader feeds."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from enum import Enum

from readerbase.functions.literals import Scalar


class DeliveryMode(Enum):
    """How a feed is delivered, which determines how duplicate keys are interpreted."""

    EVENTS = "the rows are copies of one event"
    CHANGES = "the rows are versions, and the greatest updated_at is current"
    SNAPSHOT = "it does not: every delivery is the whole table"


@dataclass(frozen=True)
class Field:
    """A column and the constraints its target table enforces. Source feeds may violate them."""

    name: str
    type: str = "string"
    required: bool = False
    width: int | None = None
    allowed: tuple[str, ...] = ()
    default: Scalar = None


@dataclass(frozen=True)
class Table:
    """A table definition. The first field is the primary key.

    ``unique`` names a second unique column, and ``day`` is the SQL expression for the event date.
    ``outlives_user`` means rows are unlinked rather than deleted when their account is deleted.
    ``arrival`` names the column that records when a row became available.
    """

    name: str
    delivery: DeliveryMode
    fields: tuple[Field, ...]
    unique: str | None = None
    day: str | None = None
    outlives_user: bool = False
    arrival: str = "created_at"

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def quarantine(self) -> str:
        """Name of the table of rejected rows, each with its ``reason`` and ``broken_rules``."""
        return f"{self.name}_quarantine"

    @property
    def landed(self) -> str:
        """Name of the table of rows ingested by file or stream, which may never reach the feed."""
        return f"{self.name}_landed"

    @property
    def landed_quarantine(self) -> str:
        """Name of the table of rejected ``landed`` events. A full load revalidates them."""
        return f"{self.landed}_quarantine"

    @property
    def ddl(self) -> str:
        return ddl(self.fields)


def ddl(fields: Iterable[Field]) -> str:
    """Return the Spark DDL schema string for ``fields``."""
    return ", ".join(f"{field.name} {field.type}" for field in fields)


TIMESTAMP_TYPE = "timestamp_ntz"
RATE_TYPE = "decimal(5,4)"
MONEY_TYPE = "decimal(10,2)"
CREATED_AT = Field("created_at", TIMESTAMP_TYPE, required=True)
UPDATED_AT = Field("updated_at", TIMESTAMP_TYPE, required=True)

# Allowed values of the categorical columns. Age and income ranges are in ascending order.
DEVICE_CATEGORIES = ("desktop", "mobile", "tablet")
PAGE_CATEGORIES = (
    "sports",
    "entertainment",
    "celebrity",
    "business",
    "lifestyle",
    "world_news",
    "opinion",
    "shopping",
    "us_news",
    "page_six",
)
PLANS = ("sports_plus", "home_delivery", "digital_all_access")
SUBSCRIPTION_STATUSES = ("active", "canceled", "past_due")
PAYMENT_METHODS = ("credit_card", "paypal")
PUSH_PLATFORMS = ("web_desktop", "web_mobile", "ios", "android")
SOCIAL_EVENT_TYPES = ("comment", "like", "share")
PRODUCT_CATEGORIES = (
    "electronics",
    "fashion",
    "home",
    "beauty",
    "sports_gear",
    "books",
    "travel",
)
AGE_RANGES = (
    "age_18_24",
    "age_25_34",
    "age_35_44",
    "age_45_54",
    "age_55_64",
    "age_65_plus",
)
GENDERS = ("m", "f", "non_binary", "unknown")
INCOME_RANGES = (
    "lt_30k",
    "range_30_50k",
    "range_50_75k",
    "range_75_100k",
    "range_100_150k",
    "gt_150k",
)
HOME_OWNERSHIP = ("owner", "renter", "unknown")
EDUCATION_LEVELS = ("high_school", "some_college", "bachelors", "graduate")

# One flag per newsletter. The first six are model features; the other four are for reporting only.
MODEL_NEWSLETTERS = (
    "nl_sports_alerts",
    "nl_morning_report",
    "nl_page_six_daily",
    "nl_celebrity_news",
    "nl_evening_update",
    "nl_post_opinion",
)
OTHER_NEWSLETTERS = (
    "nl_breaking_news",
    "nl_real_estate",
    "nl_tech_news",
    "nl_lifestyle_weekly",
)
NEWSLETTERS = MODEL_NEWSLETTERS + OTHER_NEWSLETTERS

USER_ACCOUNTS = Table(
    "user_accounts",
    DeliveryMode.CHANGES,
    (
        Field("user_id", required=True),
        Field("email", required=True, width=254),
        Field("first_name", width=100),
        Field("last_name", width=100),
        Field("account_age_days", "int", required=True, default=0),
        Field("is_registered", "boolean", required=True, default=True),
        Field("registration_date", TIMESTAMP_TYPE, required=True),
        CREATED_AT,
        UPDATED_AT,
    ),
    unique="email",
    arrival="updated_at",
)

WEB_EVENTS = Table(
    "web_events",
    DeliveryMode.EVENTS,
    (
        Field("event_id", required=True),
        Field("user_id"),
        Field("user_pseudo_id", required=True, width=64),
        Field("event_name", required=True, width=100),
        Field("event_date", "date", required=True),
        Field("event_timestamp", TIMESTAMP_TYPE, required=True),
        Field("session_id", width=64),
        Field("device_category", allowed=DEVICE_CATEGORIES),
        Field("page_category", allowed=PAGE_CATEGORIES),
        Field("page_path"),
        Field("engagement_time_msec", "int", required=True, default=0),
        Field("is_bounce", "boolean", required=True, default=False),
        CREATED_AT,
    ),
    day="event_date",
    outlives_user=True,
)

SUBSCRIPTIONS = Table(
    "subscriptions",
    DeliveryMode.CHANGES,
    (
        Field("subscription_id", required=True),
        Field("user_id", required=True),
        Field("billing_customer_id", required=True, width=50),
        Field("plan_id", required=True, allowed=PLANS),
        Field("status", required=True, allowed=SUBSCRIPTION_STATUSES),
        Field("amount", MONEY_TYPE, required=True),
        Field("currency", required=True, width=3, default="USD"),
        Field("billing_cycle_count", "int", required=True, default=0),
        Field("next_billing_date", "date"),
        Field("started_at", TIMESTAMP_TYPE, required=True),
        Field("canceled_at", TIMESTAMP_TYPE),
        Field("payment_method", allowed=PAYMENT_METHODS),
        CREATED_AT,
        UPDATED_AT,
    ),
    unique="billing_customer_id",
)

NEWSLETTER = Table(
    "newsletter",
    DeliveryMode.SNAPSHOT,
    (
        Field("record_id", required=True),
        Field("user_id"),
        Field("email", required=True, width=254),
        Field("open_rate", RATE_TYPE, required=True, default=0),
        Field("click_through_rate", RATE_TYPE, required=True, default=0),
        *(Field(flag, "boolean", required=True, default=False) for flag in NEWSLETTERS),
        Field("last_synced_at", TIMESTAMP_TYPE),
        CREATED_AT,
        UPDATED_AT,
    ),
    outlives_user=True,
)

PUSH_SUBSCRIBERS = Table(
    "push_subscribers",
    DeliveryMode.CHANGES,
    (
        Field("subscriber_id", required=True),
        Field("user_id", required=True),
        Field("external_id", required=True, width=100),
        Field("platform", required=True, allowed=PUSH_PLATFORMS),
        Field("push_opted_in", "boolean", required=True, default=True),
        Field("push_is_active", "boolean", required=True, default=True),
        Field("opted_in_at", TIMESTAMP_TYPE, required=True),
        Field("opted_out_at", TIMESTAMP_TYPE),
        Field("last_push_sent_at", TIMESTAMP_TYPE),
        Field("push_open_count", "int", required=True, default=0),
        CREATED_AT,
        UPDATED_AT,
    ),
    unique="external_id",
)

SOCIAL_EVENTS = Table(
    "social_events",
    DeliveryMode.EVENTS,
    (
        Field("engagement_id", required=True),
        Field("user_id", required=True),
        Field("event_type", required=True, allowed=SOCIAL_EVENT_TYPES),
        Field("content_id", width=100),
        Field("content_category", width=50),
        Field("engaged_at", TIMESTAMP_TYPE, required=True),
        CREATED_AT,
    ),
    day="date(engaged_at)",
)

AFFILIATE_CLICKS = Table(
    "affiliate_clicks",
    DeliveryMode.EVENTS,
    (
        Field("click_id", required=True),
        Field("user_id", required=True),
        Field("advertiser_id", required=True, width=100),
        Field("product_category", allowed=PRODUCT_CATEGORIES),
        Field("click_timestamp", TIMESTAMP_TYPE, required=True),
        Field("converted", "boolean", required=True, default=False),
        Field("transaction_id", width=100),
        Field("transaction_amount", MONEY_TYPE),
        CREATED_AT,
    ),
    day="date(click_timestamp)",
)

DEMOGRAPHIC_ATTRIBUTES = (
    Field("age_range", allowed=AGE_RANGES),
    Field("gender", allowed=GENDERS),
    Field("income_range", allowed=INCOME_RANGES),
    Field("has_children", "boolean"),
    Field("home_ownership", allowed=HOME_OWNERSHIP),
    Field("education", allowed=EDUCATION_LEVELS),
    Field("address_state", width=2),
    Field("address_zip", width=10),
)

DEMOGRAPHICS = Table(
    "demographics",
    DeliveryMode.SNAPSHOT,
    (
        Field("demo_id", required=True),
        Field("user_id"),
        Field("hashed_email", required=True, width=64),
        Field("match_confidence", "decimal(4,3)", required=True),
        *DEMOGRAPHIC_ATTRIBUTES,
        Field("match_date", "date", required=True),
        CREATED_AT,
        UPDATED_AT,
    ),
    unique="user_id",
)

DEPENDENT_FEEDS = (
    WEB_EVENTS,
    SUBSCRIPTIONS,
    NEWSLETTER,
    PUSH_SUBSCRIBERS,
    SOCIAL_EVENTS,
    AFFILIATE_CLICKS,
    DEMOGRAPHICS,
)
FEEDS = (USER_ACCOUNTS, *DEPENDENT_FEEDS)
EVENT_FEEDS = tuple(feed for feed in FEEDS if feed.delivery is DeliveryMode.EVENTS)
# In these feeds, created_at is the timestamp of the daily load that ingested the row.
DAILY_FEEDS = tuple(
    feed for feed in DEPENDENT_FEEDS if feed.delivery is not DeliveryMode.SNAPSHOT
)

IDENTITY_BRIDGE = Table(
    "identity_bridge",
    DeliveryMode.SNAPSHOT,
    (
        Field("user_pseudo_id", required=True, width=64),
        Field("user_id", required=True),
        Field("first_seen_at", TIMESTAMP_TYPE, required=True),
        Field("last_seen_at", TIMESTAMP_TYPE, required=True),
        Field("bridge_id", required=True),
    ),
)

USER_REQUESTS = Table(
    "user_requests",
    DeliveryMode.SNAPSHOT,
    (
        Field("request_id", "bigint", required=True),
        Field("request_type", required=True, allowed=("lookup", "erase")),
        Field("requested_at", TIMESTAMP_TYPE, required=True),
        Field("user_ids", "array<string>", required=True),
    ),
)
