"""Query tests with hand-computed results on synthetic data covering ties, nulls and boundaries."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal
from hashlib import sha256
from typing import NamedTuple

import pytest

from readerbase.plans import discover_queries
from readerbase.sources.schemas import (
    AFFILIATE_CLICKS,
    DEMOGRAPHICS,
    NEWSLETTER,
    PUSH_SUBSCRIBERS,
    SOCIAL_EVENTS,
    SUBSCRIPTIONS,
    USER_ACCOUNTS,
    USER_REQUESTS,
    WEB_EVENTS,
)
from readerbase.sources.store_schema import (
    MODEL_FEATURES,
    MODEL_RUNS,
    PRIOR_STORE,
    SCORE_COLUMNS,
)
from tests.support import assert_same_rows, may_datetime, row, write_feeds

SUB, CHURN, _ = SCORE_COLUMNS


class Example(NamedTuple):
    """A query's input tables and expected rows, optionally limited to selected columns."""

    tables: dict
    expected: list
    columns: str = "*"


def table(table_def, columns, *rows):
    """Build a table from column names and rows. Identical input rows become exact duplicates."""
    full_rows = {
        repr(values): row(table_def, **dict(zip(columns.split(), values)))
        for values in rows
    }
    return {table_def: [full_rows[repr(values)] for values in rows]}


def digest(text):
    return sha256(text.encode()).hexdigest()


def model(run_id, status, *centroid_ages):
    """Build a model run row whose centroids differ only in account age, which is left unscaled."""
    age_mask = [float(name == "account_age_days") for name in MODEL_FEATURES]
    return (
        run_id,
        status,
        [0.0] * len(age_mask),
        age_mask,
        [[age * x for x in age_mask] for age in centroid_ages],
    )


ACCOUNTS = table(
    USER_ACCOUNTS,
    "user_id email account_age_days is_registered created_at updated_at",
    ("ann", "old@x.example", 99, False, may_datetime(3, 23), may_datetime(24, 23, 59)),
    ("ann", "Ann@x.example", 1, True, may_datetime(3, 23), may_datetime(25)),
    ("bob", "both@x.example", 2, True, may_datetime(9), may_datetime(9)),
    ("cy", "both@x.example", 3, False, may_datetime(4), may_datetime(25)),
    *[("dee", "BOTH@x.example", 4, True, may_datetime(5), may_datetime(5))] * 2,
)
EVENTS = table(
    WEB_EVENTS,
    "event_id user_id user_pseudo_id session_id event_name device_category",
    *[("e1", "bob", "home", "s1", "view", "mobile")] * 2,
    ("e2", "ann", "home", "s2", "view", None),
    ("e3", None, "home", "s2", "view", None),
    ("e4", None, "home", "s3", "View", ""),
    ("e5", "ann", "work", None, "view", "mobile"),
    ("e6", None, "kiosk", "s4", "view", "mobile"),
    ("e7", "gone", "cafe", "s5", "view", "mobile"),
    ("e8", None, "home", None, "view", "mobile"),
)
SUBSCRIPTION_RECORDS = table(
    SUBSCRIPTIONS,
    "subscription_id user_id status amount billing_cycle_count payment_method next_billing_date"
    " created_at updated_at",
    (
        "s1",
        "ann",
        "active",
        10.00,
        1,
        "paypal",
        date(2026, 6, 1),
        may_datetime(2),
        may_datetime(2),
    ),
    ("s1", "gone", "canceled", 5, 0, "paypal", None, may_datetime(25), may_datetime(1)),
    (
        "s2",
        "ann",
        "active",
        1,
        1,
        "paypal",
        None,
        may_datetime(24, 23),
        may_datetime(2),
    ),
    (
        "s2",
        "ann",
        "active",
        10.02,
        2,
        None,
        date(2026, 7, 1),
        may_datetime(25),
        may_datetime(3),
    ),
    (
        "s3",
        "bob",
        "active",
        10.00,
        3,
        None,
        date(2026, 7, 2),
        may_datetime(25),
        may_datetime(3),
    ),
    (
        "s4",
        "cy",
        "active",
        10.00,
        4,
        None,
        date(2026, 6, 9),
        may_datetime(3),
        may_datetime(3),
    ),
    (
        "s5",
        "Ann",
        "Active",
        7,
        0,
        "paypal",
        date(2026, 6, 9),
        may_datetime(3),
        may_datetime(3),
    ),
    (
        "s6",
        "dee",
        "past_due",
        7,
        0,
        "credit_card",
        None,
        may_datetime(3),
        may_datetime(3),
    ),
)
NEWSLETTER_PROFILES = table(
    NEWSLETTER,
    "record_id user_id email open_rate click_through_rate nl_page_six_daily nl_tech_news",
    ("n1", "ann", "a@x.example", 0.1499, -0.0005, False, True),
    ("n2", None, " ann@X.example", 0.15, 0, True, True),
    ("n3", None, "both@x.example", 0.3490, 0.001, False, False),
    ("n4", None, "old@x.example", 0.35, 1.2, True, True),
)
PUSH = table(
    PUSH_SUBSCRIBERS,
    "subscriber_id user_id external_id platform push_is_active push_open_count updated_at",
    ("p1", "ann", "x", "ios", True, 1, may_datetime(1)),
    ("p2", "ann", "x", "ios", True, 0, may_datetime(1)),
    ("p3", "cy", "y", "ios", True, 9, may_datetime(1)),
    ("p3", "cy", "y", "ios", False, 0, may_datetime(2)),
    ("p4", "bob", "X", "ios", True, 0, may_datetime(1)),
    ("p5", None, " BOB", "iOS", True, 3, may_datetime(1)),
)
SOCIAL = table(
    SOCIAL_EVENTS,
    "engagement_id user_id event_type",
    *[("g1", "ann", "like")] * 3,
    ("g2", "ann", "like"),
    ("g3", "gone", "Like"),
)
CLICKS = table(
    AFFILIATE_CLICKS,
    "click_id user_id product_category converted transaction_amount",
    ("c1", "ann", "books", True, 1.00),
    ("c2", "ann", "books", False, -1.01),
    ("c3", "bob", "books", True, None),
    ("c4", "bob", None, False, None),
)
DEMOGRAPHIC_MATCHES = table(
    DEMOGRAPHICS,
    "demo_id user_id hashed_email match_confidence age_range has_children",
    ("d1", "ann", "h", 0.700, "age_18_24", True),
    ("d2", None, f" {digest('ann@x.example').upper()}", 0.699, "age_18_24", None),
    ("d3", None, digest("both@x.example"), 0.900, None, False),
    ("d4", "cy", "h", 0.899, "age_25_34", True),
    ("d5", "bob", "h", 0.950, "age_25_34", None),
    ("d6", None, digest("old@x.example"), 0.950, "age_25_34", None),
)
STORE = table(
    PRIOR_STORE,
    f"user_id persona_label {SUB} {CHURN} bounce_rate ratio_sports total_comments",
    ("ann", "sports_focused", 0.4, 0.5, 0.2, 0.0005, 1),
    ("bob", "sports_focused", 0.3999, 0.9, 0.1999, 0.0005, 0),
    ("cy", "sports_focused", 0.7005, 0.5, 0, 0.0005, 0),
    ("dee", None, 0.5016, None, 0.8, 0.5005, 0),
)
PUBLISHER_TABLES = (
    ACCOUNTS
    | EVENTS
    | SUBSCRIPTION_RECORDS
    | NEWSLETTER_PROFILES
    | PUSH
    | SOCIAL
    | CLICKS
    | DEMOGRAPHIC_MATCHES
    | STORE
)

EXAMPLES = {
    "user_summary": Example(
        ACCOUNTS, [(4, 3, 3, date(2026, 5, 3), date(2026, 5, 9), 3)]
    ),
    "web_traffic_breakdown": Example(
        EVENTS,
        [
            ("event_name", "view", 7, 4, 87.5),
            ("event_name", "View", 1, 1, 12.5),
            ("device_category", "mobile", 5, 4, 62.5),
            ("device_category", None, 2, 1, 25.0),
            ("device_category", "", 1, 1, 12.5),
            ("page_category", None, 8, 4, 100.0),
        ],
    ),
    "top_events": Example(
        {WEB_EVENTS: [{"event_name": name} for name in "zzabcdefghijZ"]},
        [*zip("zZabcdefgh", [2, 1, 1, 1, 1, 1, 1, 1, 1, 1], range(1, 11))],
        "event_name event_count rank",
    ),
    "activity_histogram": Example(
        {
            WEB_EVENTS: sum(
                ([{"user_pseudo_id": f"d{n}"}] * n for n in (49, 50, 99, 499, 500)), []
            )
        },
        [("0-49", 1, 1), ("50-99", 2, 2), ("200-499", 4, 1), ("500+", 5, 1)],
    ),
    "subscription_summary": Example(
        SUBSCRIPTION_RECORDS,
        [
            ("active", "sports_plus", 4, 10.01, 10.0, 10.02, 3),
            ("Active", "sports_plus", 1, 7.0, 7.0, 7.0, 0),
            ("past_due", "sports_plus", 1, 7.0, 7.0, 7.0, 0),
        ],
    ),
    "payment_method_breakdown": Example(
        SUBSCRIPTION_RECORDS,
        [(None, 3, 50.0), ("paypal", 2, 33.3), ("credit_card", 1, 16.7)],
    ),
    "email_tier_summary": Example(
        NEWSLETTER_PROFILES,
        [
            ("low", 1, 0.15, -0.001, 0),
            ("medium", 2, 0.25, 0.001, 1),
            ("high", 1, 0.35, 1.2, 1),
        ],
    ),
    "newsletter_popularity": Example(
        NEWSLETTER_PROFILES, [(0, 0, 2, 0, 0, 0, 0, 0, 3, 0)]
    ),
    "push_platform_summary": Example(
        PUSH, [("ios", 4, 80.0, 3, 0.3), ("iOS", 1, 20.0, 1, 3.0)]
    ),
    "social_breakdown": Example(SOCIAL, [("like", 2, 1, 66.7), ("Like", 1, 1, 33.3)]),
    "social_user_summary": Example(SOCIAL, [(2, 2, 2)]),
    "commerce_category_summary": Example(
        CLICKS, [("books", 3, 2, -0.01, 2, 66.7), (None, 1, 1, None, 0, 0.0)]
    ),
    "demographic_crosstab": Example(
        DEMOGRAPHIC_MATCHES,
        [
            ("age_18_24", None, 2, 33.3, 1),
            ("age_25_34", None, 3, 50.0, 1),
            (None, None, 1, 16.7, 0),
        ],
    ),
    "confidence_histogram": Example(
        DEMOGRAPHIC_MATCHES,
        [
            ("0.90-1.00 (high)", 3, 50.0),
            ("0.70-0.89 (above threshold)", 2, 33.3),
            ("below 0.70 (excluded from ML)", 1, 16.7),
        ],
    ),
    "persona_distribution": Example(
        {PRIOR_STORE: [{"persona_label": "loyalist"}] + [{}] * 15},
        [("loyalist", 1, 6.3), (None, 15, 93.8)],
    ),
    "feature_coverage": Example(
        {PRIOR_STORE: [{"total_sessions": n, "age_score": n // 5} for n in range(10)]},
        [(90.0, 0.0, 0.0, 0.0, 0.0, 50.0, False, True)],
    ),
    "bounce_histogram": Example(
        STORE,
        [
            ("0.00 (no bounce)", 1, 25.0),
            ("0.01-0.19 (low)", 1, 25.0),
            ("0.20-0.39 (moderate)", 1, 25.0),
            ("0.80-1.00 (very high)", 1, 25.0),
        ],
    ),
    "propensity_summary": Example(
        STORE, [(0.4, 0.501, 0.701, 0.5, 0.633, 0.9, None, None, None)]
    ),
    "affinity_summary": Example(STORE, [(0.126, *[0.0] * 7)]),
    "persona_profile": Example(
        STORE,
        [
            ("sports_focused", 3, 0.5, 0.633, None, 0.001, 0.0, 0.3, 0.0, 0.133),
            (None, 1, 0.502, None, None, 0.501, 0.0, 0.0, 0.0, 0.8),
        ],
    ),
    "top_loyalists": Example(
        table(
            PRIOR_STORE,
            "user_id persona_label total_sessions",
            *((user, "loyalist", 5 + (user == "z")) for user in "abcdefghijzZ"),
            ("x", "Loyalist", 9),
            ("y", None, 9),
        ),
        [*zip("zZabcdefgh", range(1, 11))],
        "user_id rank",
    ),
    "cluster_sizes": Example(
        {
            PRIOR_STORE: [
                {"cluster_id": cluster} for cluster in [None, 7, 3, 3] + [0] * 397
            ]
        },
        [(7, 1, 0.0025, True), (3, 2, 0.005, False), (0, 397, 0.9925, False)],
    ),
    "orphan_report": Example(
        PUBLISHER_TABLES,
        [
            ("subscriptions", 1),
            ("newsletter", 3),
            ("push_subscribers", 1),
            ("social_events", 1),
            ("affiliate_clicks", 0),
            ("demographics", 3),
            ("prior_store", 0),
        ],
    ),
    "check_unique_keys": Example(
        PUBLISHER_TABLES,
        [
            ("user_accounts", "user_id", "ann", "primary", 2),
            ("user_accounts", "user_id", "dee", "primary", 2),
            ("user_accounts", "email", "both@x.example", "unique", 2),
            ("web_events", "event_id", "e1", "primary", 2),
            ("subscriptions", "subscription_id", "s1", "primary", 2),
            ("subscriptions", "subscription_id", "s2", "primary", 2),
            ("push_subscribers", "subscriber_id", "p3", "primary", 2),
            ("push_subscribers", "external_id", "x", "unique", 2),
            ("social_events", "engagement_id", "g1", "primary", 3),
        ],
    ),
    "check_foreign_keys": Example(
        PUBLISHER_TABLES,
        [
            ("web_events", "e7", "gone"),
            ("identity_bridge", "cafe", "gone"),
            ("subscriptions", "s5", "Ann"),
            ("social_events", "g3", "gone"),
        ],
    ),
    "check_load_totals": Example(
        PUBLISHER_TABLES | {WEB_EVENTS: EVENTS[WEB_EVENTS] + [{}] * 7},
        [
            ("web_events", 15, 15, 1500, True),
            ("user_accounts", 0, 0, 0, True),
            ("subscriptions", 0, 0, 0, True),
            ("newsletter", 3, 0, 0, False),
            ("push_subscribers", 1, 0, 0, False),
            ("social_events", 0, 0, 0, True),
            ("affiliate_clicks", 0, 0, 0, True),
            ("demographics", 3, 0, 0, False),
        ],
        "table_name observed low high passed",
    ),
    "run_alerts": Example(
        table(
            MODEL_RUNS,
            "run_id silhouette runtime_seconds scaler_mean scaler_std centroids",
            (1, 0.5, 10, [], [], []),
            (2, None, 20, [], [], []),
            (3, 0.45, None, [], [], []),
            (4, 0.3999, 31, [], [], []),
        ),
        [
            (1, None, False, None, False),
            (2, None, False, 10.0, False),
            (3, 0.05, False, 15.0, False),
            (4, 0.0501, True, 15.0, True),
        ],
    ),
    "identity_pairs": Example(
        EVENTS,
        [
            ("ann", "home", 2, 2),
            ("ann", "work", 2, 1),
            ("bob", "home", 1, 2),
            ("gone", "cafe", 1, 1),
        ],
    ),
    "identity_resolution_rates": Example(
        PUBLISHER_TABLES,
        [
            ("web_events", 8, 4, 3, 1, 7 / 8),
            ("newsletter", 4, 1, 1, 2, 0.5),
            ("demographics", 6, 3, 1, 2, 4 / 6),
            ("push_subscribers", 5, 4, 1, 0, 1.0),
        ],
    ),
    "stitched_web_features": Example(
        EVENTS,
        [("ann", 2, 5, 2.5, 3, 1), ("bob", 1, 1, 1.0, 0, 0), ("gone", 1, 1, 1.0, 0, 0)],
        "user_id total_sessions total_pageviews pageviews_per_session stitched_events"
        " sessions_gained",
    ),
    "refresh_demographics": Example(
        PUBLISHER_TABLES,
        [
            ("d1", "ann", "age_18_24", "given", False),
            ("d2", "ann", None, "stitched", True),
            ("d3", None, None, "ambiguous", False),
            ("d4", "cy", "age_25_34", "given", False),
            ("d5", "bob", "age_25_34", "given", False),
            ("d6", None, "age_25_34", "unmatched", False),
        ],
        "demo_id user_id age_range resolution excluded",
    ),
    "merge_user_changes": Example(
        ACCOUNTS,
        [
            ("ann", 1, "updated"),
            ("bob", 2, "unchanged"),
            ("cy", 3, "inserted"),
            ("dee", 4, "unchanged"),
        ],
        "user_id account_age_days action",
    ),
    "merge_subscription_changes": Example(
        SUBSCRIPTION_RECORDS,
        [
            ("s1", "paypal", may_datetime(2), "stale"),
            ("s2", None, may_datetime(24, 23), "updated"),
            ("s3", None, may_datetime(25), "inserted"),
            ("s4", None, may_datetime(3), "unchanged"),
            ("s5", "paypal", may_datetime(3), "unchanged"),
            ("s6", "credit_card", may_datetime(3), "unchanged"),
        ],
        "subscription_id payment_method created_at action",
    ),
    "latest_active_subscription": Example(
        SUBSCRIPTION_RECORDS,
        [("ann", "s2", 2), ("bob", "s3", 1), ("cy", "s4", 1)],
        "user_id subscription_id active_subscriptions",
    ),
    # The latest approved run clusters the ages as {0, 1}, {4, 6}, {9}. Run 2 gives {0, 1, 4} and
    # {6, 9}; the latter ties on overlap and maps to cluster 1. Run 1 has a single non-empty
    # cluster, which also ties and maps to cluster 0.
    "cluster_ensemble": Example(
        table(
            PRIOR_STORE,
            "user_id total_sessions account_age_days",
            *((f"u{age}", 5, age) for age in (0, 1, 4, 6, 9)),
            ("newcomer", 4, 9),
        )
        | table(
            MODEL_RUNS,
            "run_id status scaler_mean scaler_std centroids",
            model(1, "approved", 100, 0),
            model(2, "approved", 9, 1),
            model(3, "approved", 0, 5, 10),
            model(4, "rejected", 0, 1),
        ),
        [("u0", 0, 3), ("u1", 0, 3), ("u4", 0, 2), ("u6", 1, 2), ("u9", 0, 1)],
    ),
    "persona_batch_lookup": Example(
        STORE
        | table(
            USER_REQUESTS,
            "request_id request_type user_ids",
            (1, "lookup", ["ann", None, "dee", "Ann", "ann"]),
            (2, "lookup", []),
            (3, "erase", ["bob"]),
        ),
        [
            (1, 0, "ann", "sports_focused", False, 0.4, 0.5, None),
            (1, 1, None, "new_user", True, None, None, None),
            (1, 2, "dee", "sports_cold_start", True, None, None, None),
            (1, 3, "Ann", "new_user", True, None, None, None),
            (1, 4, "ann", "sports_focused", False, 0.4, 0.5, None),
        ],
    ),
    "advertiser_segment": Example(PUBLISHER_TABLES, [("ann", 0.4, 2)]),
    "churn_watchlist": Example(
        PUBLISHER_TABLES,
        [
            ("ann", "sports_focused", 0.5, date(2026, 6, 1), 20.02, 1),
            ("cy", "sports_focused", 0.5, date(2026, 6, 9), 10.0, 2),
        ],
    ),
    "newsletter_picks": Example(
        ACCOUNTS
        | table(
            PRIOR_STORE,
            "user_id persona_label newsletter_count",
            *((user, "fan", 1) for user in ("ann", "bob", "gone")),
            ("cy", "fan", 0),
            ("dee", None, 1),
        )
        | {
            WEB_EVENTS: [
                {"user_id": user, "page_path": f"{page}?{user}"}
                for user, pages in dict(
                    ann="bcf", bob="abcdefghj", cy="ijj", gone="i"
                ).items()
                for page in [*pages, ""]
            ]
        },
        [
            *(("ann", rank, page) for rank, page in enumerate("jadeg", 1)),
            ("bob", 1, "i"),
        ],
        "user_id rank page",
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_example(name, data_dir):
        example = EXAMPLES[name]
        result_df = discover_queries()[name](
            spark, write_feeds(data_dir, example.tables)
        )
        rows = result_df.select(*example.columns.split()).collect()
        return [
            [float(x) if isinstance(x, Decimal) else x for x in values]
            for values in rows
        ]

    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in EXAMPLES
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name].expected)


def test_cache_entry_includes_null_fields_and_expires_after_one_week(spark, tmp_path):
    user_record = {"user_id": 'a"b', "persona_label": "fan", SUB: 0.25}
    tables = {PRIOR_STORE: [user_record, {SUB: 0.5}]}
    [entry] = discover_queries()["export_persona_cache"](
        spark, write_feeds(tmp_path, tables)
    ).collect()
    assert (entry.cache_key, entry.expires_at) == (
        'persona:public:a"b',
        datetime(2026, 6, 8),
    )
    assert (
        json.loads(entry.payload)
        == dict.fromkeys(["cluster_id", *SCORE_COLUMNS]) | user_record
    )
