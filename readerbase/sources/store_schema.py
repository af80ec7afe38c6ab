"""Schemas for the feature store (one row per account) and the model run log."""

from __future__ import annotations

from dataclasses import replace

from readerbase.sources.schemas import (
    CREATED_AT,
    MONEY_TYPE,
    NEWSLETTERS,
    OTHER_NEWSLETTERS,
    RATE_TYPE,
    TIMESTAMP_TYPE,
    UPDATED_AT,
    DeliveryMode,
    Field,
    Table,
)

SCORE_TYPE = "decimal(6,4)"
DEPTH_TYPE = "decimal(8,4)"
REVENUE_TYPE = "decimal(12,2)"

# The site sections that have an affinity feature, in feature order.
SECTIONS = (
    "sports",
    "entertainment",
    "celebrity",
    "shopping",
    "opinion",
    "world_news",
    "business",
    "lifestyle",
)

# The 50 feature columns and their types, in feature order.
FEATURE_TYPES = {
    "total_sessions": "int",
    "total_pageviews": "int",
    "active_days": "int",
    "avg_session_duration": "decimal(10,2)",
    "avg_pages_per_session": DEPTH_TYPE,
    "bounce_rate": RATE_TYPE,
    "mobile_ratio": RATE_TYPE,
    "desktop_ratio": RATE_TYPE,
    "pageviews_per_session": DEPTH_TYPE,
    "days_since_last_visit": "int",
    "account_age_days": "int",
    **{f"ratio_{section}": RATE_TYPE for section in SECTIONS},
    "has_subscription": "boolean",
    "subscription_amount": MONEY_TYPE,
    "total_billing_cycles": "int",
    "days_until_renewal": "int",
    "newsletter_count": "smallint",
    "open_rate": RATE_TYPE,
    "click_through_rate": RATE_TYPE,
    "email_engagement_score": "smallint",
    **{flag: "boolean" for flag in NEWSLETTERS},
    "total_comments": "int",
    "total_likes_given": "int",
    "total_shares": "int",
    "social_engagement_score": "int",
    "total_affiliate_clicks": "int",
    "total_transactions": "int",
    "total_revenue_generated": REVENUE_TYPE,
    "conversion_rate": RATE_TYPE,
    "avg_transaction_value": MONEY_TYPE,
    "unique_advertisers_clicked": "int",
    "age_score": "smallint",
    "income_score": "smallint",
    "has_children": "boolean",
}

# The 46 features used for clustering and scoring. Saved scalers and centroids use this order.
MODEL_FEATURES = tuple(name for name in FEATURE_TYPES if name not in OTHER_NEWSLETTERS)

SCORE_COLUMNS = (
    "subscription_propensity_score",
    "churn_propensity_score",
    "commerce_propensity_score",
)
ALGORITHMS = ("kmeans", "bisecting_kmeans", "gmm", "hdbscan", "ensemble")

MODEL_FIELDS = (
    Field("persona_label", width=50),
    Field("cluster_id", "smallint"),
    Field("algorithm_used", allowed=ALGORITHMS),
    Field("cluster_score", SCORE_TYPE),
    Field("last_updated", TIMESTAMP_TYPE),
    *(Field(name, SCORE_TYPE) for name in SCORE_COLUMNS),
    Field("soft_persona_scores"),
    Field("cluster_top_features"),
)
MODEL_COLUMNS = tuple(field.name for field in MODEL_FIELDS)

FEATURE_STORE = Table(
    "feature_store",
    DeliveryMode.SNAPSHOT,
    (
        Field("user_id", required=True),
        CREATED_AT,
        UPDATED_AT,
        Field("is_new_user", "boolean", required=True, default=False),
        *(
            Field(
                name, dtype, required=True, default=False if dtype == "boolean" else 0
            )
            for name, dtype in FEATURE_TYPES.items()
        ),
        *MODEL_FIELDS,
    ),
)

# The previous week's feature store, delivered alongside the feeds.
PRIOR_STORE = replace(FEATURE_STORE, name="prior_store")

# Point-in-time feature store rows for each ``snapshot_date``, scored by the model active then.
FEATURE_SNAPSHOTS = Table(
    "feature_snapshots",
    DeliveryMode.SNAPSHOT,
    (*FEATURE_STORE.fields, Field("run_id", "bigint"), Field("snapshot_date", "date")),
)

MODEL_RUNS = Table(
    "model_runs",
    DeliveryMode.SNAPSHOT,
    (
        Field("run_id", "bigint", required=True),
        Field("started_at", TIMESTAMP_TYPE, required=True),
        Field("status", required=True, allowed=("approved", "rejected", "failed")),
        Field("algorithm", required=True, allowed=ALGORITHMS),
        Field("silhouette", SCORE_TYPE),
        Field("runtime_seconds", "int"),
        Field("scaler_mean", "array<double>", required=True),
        Field("scaler_std", "array<double>", required=True),
        Field("centroids", "array<array<double>>", required=True),
    ),
)
