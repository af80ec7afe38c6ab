"""Test the feature definitions on small datasets with hand-computed expected values."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from readerbase.operators import features
from readerbase.operators.feature_store import upsert_features
from readerbase.operators.sessions import (
    merge_visits,
    session_bounces,
    build_visit_fragments,
)
from readerbase.plans.features import build_feature_store
from readerbase.sources import schemas
from readerbase.sources.store_schema import FEATURE_STORE, FEATURE_TYPES, MODEL_COLUMNS
from tests.support import make_df, collect_by_key, may_datetime, values, write_feeds


def make_event(user_id, **columns):
    return {"user_id": user_id, **columns}


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    user_ids = [
        "absent",
        "reader",
        "sessionless",
        "future",
        "overdue",
        "lifted",
        "fan",
        "shopper",
    ]
    social_event_types = (
        ["comment"] * 10 + ["like"] * 20 + ["share"] * 5 + ["Like", "report"]
    )
    past_due_fields = {
        "status": "past_due",
        "next_billing_date": date(2026, 5, 25),
        "amount": "9.99",
    }
    tables = {
        schemas.USER_ACCOUNTS: [
            {
                "user_id": user_id,
                "created_at": may_datetime(22, 23),
                "account_age_days": 999,
            }
            for user_id in user_ids
        ],
        schemas.WEB_EVENTS: [
            *[
                make_event(
                    "reader", event_id="twice", session_id="a", page_category="sports"
                )
            ]
            * 2,
            make_event(
                "reader", session_id="a", event_name="scroll", page_category="us_news"
            )
            | {"is_bounce": True},
            make_event(
                "reader",
                session_id="b",
                engagement_time_msec=4020,
                device_category="mobile",
            ),
            make_event(
                "reader", event_date=date(2026, 4, 30), device_category="tablet"
            ),
            make_event("sessionless", event_date=date(2025, 1, 1)),
            make_event("future", session_id="c", event_date=date(2026, 6, 3)),
            make_event("no account", session_id="d"),
            make_event(None, session_id="e"),
        ],
        schemas.SUBSCRIPTIONS: [
            {"user_id": "overdue", **past_due_fields},
            {"user_id": "lifted", **past_due_fields},
            {"user_id": "lifted", "status": "canceled", "billing_cycle_count": 30},
            {
                "user_id": "reader",
                "subscription_id": "s",
                "amount": "5",
                "updated_at": may_datetime(1),
            },
            {
                "user_id": "reader",
                "subscription_id": "s",
                "amount": "7",
                "updated_at": may_datetime(2),
            },
        ],
        schemas.NEWSLETTER: [
            {"user_id": "fan", "open_rate": "0.1", "last_synced_at": None},
            {
                "user_id": "fan",
                "open_rate": "1.2",
                "click_through_rate": "-0.1",
                "last_synced_at": may_datetime(1),
                "nl_sports_alerts": True,
                "nl_real_estate": True,
            },
            {"user_id": "reader", "open_rate": "0.15"},
        ],
        schemas.SOCIAL_EVENTS: [
            {"user_id": "fan", "event_type": event_type}
            for event_type in social_event_types
        ],
        schemas.AFFILIATE_CLICKS: [
            *[{"user_id": "shopper", "converted": True, "transaction_amount": "45"}]
            * 4,
            *[{"user_id": "shopper", "advertiser_id": "same"}] * 15,
            {"user_id": "shopper", "advertiser_id": "Same", "transaction_amount": "20"},
        ],
        schemas.DEMOGRAPHICS: [
            {"user_id": "fan", "match_confidence": "0.699", "age_range": "age_65_plus"},
            {"user_id": "reader", "match_confidence": "0.7", "age_range": "age_25_34"},
        ],
    }
    return build_feature_store(
        spark, write_feeds(tmp_path_factory.mktemp("feeds"), tables)
    )


@pytest.fixture(scope="module")
def store(built):
    return collect_by_key(built)


def test_one_row_per_account_with_declared_schema(built, store):
    assert built.dtypes == [(field.name, field.type) for field in FEATURE_STORE.fields]
    assert len(store) == 8 and "no account" not in store


def test_user_without_source_data_gets_defaults(store):
    absent = store["absent"]
    nonzero_features = {
        name: absent[name] for name in FEATURE_TYPES if absent[name] != 0
    }
    assert nonzero_features == {"days_since_last_visit": 365, "account_age_days": 10}
    assert absent.is_new_user and absent.has_children is False
    assert absent.created_at == absent.updated_at == datetime(2026, 6, 1)
    assert all(absent[name] is None for name in MODEL_COLUMNS)


def test_all_events_count_as_pageviews_and_duration_is_averaged_per_event(store):
    reader = store["reader"]
    assert (reader.total_sessions, reader.total_pageviews, reader.active_days) == (
        2,
        4,
        2,
    )
    assert reader.avg_session_duration == Decimal("1.01")
    assert reader.pageviews_per_session == reader.avg_pages_per_session == 2
    assert reader.bounce_rate == Decimal("0.5")


def test_unlisted_categories_count_only_in_ratio_denominators(store):
    reader = store["reader"]
    assert (reader.ratio_sports, reader.mobile_ratio) == (
        Decimal("0.25"),
        Decimal("0.25"),
    )
    assert reader.desktop_ratio == 0


def test_recency_is_not_clamped(store):
    recency = [
        store[user_id].days_since_last_visit
        for user_id in ("reader", "sessionless", "future")
    ]
    assert recency == [31, 516, -2]


def test_user_with_only_sessionless_pageviews_is_flagged_as_new(store):
    reader = store["sessionless"]
    assert reader.is_new_user and reader.total_pageviews == 1
    assert reader.pageviews_per_session == reader.bounce_rate == 0


def test_subscription_features_take_max_of_each_column_independently(store):
    assert (
        store["overdue"].days_until_renewal,
        store["overdue"].subscription_amount,
    ) == (-7, 0)
    assert (
        store["lifted"].days_until_renewal,
        store["lifted"].total_billing_cycles,
    ) == (0, 30)
    assert store["reader"].has_subscription and store["reader"].subscription_amount == 7


def test_email_features_use_latest_profile_and_clamp_rates(store):
    fan = store["fan"]
    assert (fan.open_rate, fan.click_through_rate, fan.email_engagement_score) == (
        1,
        0,
        2,
    )
    assert fan.newsletter_count == 1 and fan.nl_real_estate
    assert store["reader"].email_engagement_score == 1


def test_social_score_is_weighted_sum_of_comments_likes_and_shares(store):
    assert store["fan"].social_engagement_score == 60


def test_revenue_includes_amounts_from_unconverted_clicks(store):
    shopper = store["shopper"]
    assert (shopper.total_revenue_generated, shopper.avg_transaction_value) == (200, 50)
    assert (shopper.conversion_rate, shopper.unique_advertisers_clicked) == (
        Decimal("0.2"),
        6,
    )


def test_demographics_require_minimum_match_confidence(store):
    assert (store["fan"].age_score, store["reader"].age_score) == (0, 2)


def test_feature_overflow_raises_error_naming_user_and_column(spark):
    def get_pageviews_per_session(num_pageviews):
        events_df = make_df(
            spark,
            schemas.WEB_EVENTS,
            [make_event("crawler", session_id="s")] * num_pageviews,
        )
        return features.web_features(events_df).first().pageviews_per_session

    assert get_pageviews_per_session(9_999) == 9_999
    with pytest.raises(
        PySparkException, match="pageviews_per_session of user crawler is 10000"
    ):
        get_pageviews_per_session(10_000)


def test_upsert_preserves_created_at_and_model_columns(spark):
    old = {
        "created_at": may_datetime(1),
        "persona_label": "loyalist",
        "total_sessions": 1,
    }
    new = {
        "created_at": may_datetime(9),
        "updated_at": may_datetime(9),
        "total_sessions": 2,
        "has_children": None,
    }
    existing_df = make_df(
        spark, FEATURE_STORE, [{"user_id": "kept", **old}, {"user_id": "gone", **old}]
    )
    updates_df = make_df(
        spark, FEATURE_STORE, [{"user_id": "kept", **new}, {"user_id": "new", **new}]
    )
    columns = (
        "user_id",
        "created_at",
        "updated_at",
        "persona_label",
        "has_children",
        "action",
    )
    assert values(upsert_features(existing_df, updates_df), *columns) == [
        ("gone", may_datetime(1), may_datetime(1), "loyalist", False, "unchanged"),
        ("kept", may_datetime(1), may_datetime(9), "loyalist", None, "updated"),
        ("new", may_datetime(9), may_datetime(9), None, None, "inserted"),
    ]


def test_bounce_is_single_event_session_under_ten_seconds(spark):
    sessions = [("brief", 9_999), ("long", 10_000), ("two", 1), ("two", 1), (None, 1)]
    rows = [
        {"user_pseudo_id": "d", "session_id": session_id, "engagement_time_msec": msec}
        for session_id, msec in sessions
    ]
    bounces_df = session_bounces(make_df(spark, schemas.WEB_EVENTS, rows))
    bounced_by_session = dict(values(bounces_df, "session_id", "bounced"))
    assert bounced_by_session == {"brief": True, "long": False, "two": False}


def test_visit_ends_only_when_inactivity_exceeds_session_gap(spark):
    timestamps = [
        may_datetime(1, 23, 45),
        may_datetime(2, 0, 15),
        may_datetime(2, 0, 45, 0, 1),
        may_datetime(2, 0, 46),
    ]
    rows = [
        {"user_pseudo_id": "d", "session_id": "s", "event_timestamp": ts}
        for ts in timestamps
    ]
    visits_df = merge_visits(
        build_visit_fragments(make_df(spark, schemas.WEB_EVENTS, rows))
    )
    assert values(visits_df, "started_at", "ended_at") == [
        tuple(timestamps[:2]),
        tuple(timestamps[2:]),
    ]
