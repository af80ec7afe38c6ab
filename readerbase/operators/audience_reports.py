"""Audience and persona reports built on the feature store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc

from readerbase.functions import first_match, literal, literals, mean
from readerbase.operators.frames import aggregate, project
from readerbase.operators.joins import lookup_join
from readerbase.operators.shares import (
    order_by_size_desc,
    top_k_rows,
    with_percent,
    with_total,
)
from readerbase.settings import DEFAULTS
from readerbase.sources.store_schema import MODEL_FEATURES, SCORE_COLUMNS, SECTIONS

SCORE_NAMES = dict(zip(("sub", "churn", "commerce"), SCORE_COLUMNS))
PERCENTILES = {"p10": 0.10, "p50": 0.50, "p90": 0.90, "p99": 0.99}
# The relative rank error of percentile_approx is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000
# HyperLogLog sketches use 2^14 registers, for a standard error of about 0.8%.
SKETCH_BITS = 14


def persona_distribution(
    store: DataFrame, default_label: str | None = None
) -> DataFrame:
    """Return each persona's user count and share. Null personas are shown as ``default_label``."""
    label_expr = f"coalesce(persona_label, {literal(default_label)}) AS persona_label"
    personas = with_percent(aggregate(store, label_expr, users="count(*)"), "users")
    return order_by_size_desc(personas, "users", "persona_label")


def cluster_sizes(
    store: DataFrame, min_share: float = DEFAULTS.clustering.min_cluster_share
) -> DataFrame:
    """Return the size of each cluster, flagging those below ``min_share`` of clustered users."""
    sizes = aggregate(
        store.filter("cluster_id IS NOT NULL"), "cluster_id", users="count(*)"
    )
    return project(
        with_total(sizes, "users"),
        "cluster_id",
        "users",
        share="users / total",
        too_small=f"users < {literal(min_share)} * total",
    )


def bounce_histogram(store: DataFrame) -> DataFrame:
    """Count users per bounce rate bucket. Users with no visits fall in the first bucket."""
    bucket_expr = first_match(
        [
            ("bounce_rate = 0", "0.00 (no bounce)"),
            ("bounce_rate < 0.2", "0.01-0.19 (low)"),
            ("bounce_rate < 0.4", "0.20-0.39 (moderate)"),
            ("bounce_rate < 0.6", "0.40-0.59 (average)"),
            ("bounce_rate < 0.8", "0.60-0.79 (high)"),
        ],
        "0.80-1.00 (very high)",
    )
    bucket_counts = aggregate(
        store, f"{bucket_expr} AS bounce_bucket", users="count(*)"
    )
    return with_percent(bucket_counts, "users").orderBy("bounce_bucket")


def propensity_summary(store: DataFrame) -> DataFrame:
    """Return one row with the min, mean and max of each propensity score."""
    agg_exprs = {}
    for name, score in SCORE_NAMES.items():
        agg_exprs[f"{name}_min"] = f"CAST(min({score}) AS decimal(6,3))"
        agg_exprs[f"{name}_avg"] = mean(score, "decimal(6,3)")
        agg_exprs[f"{name}_max"] = f"CAST(max({score}) AS decimal(6,3))"
    return aggregate(store, **agg_exprs)


def affinity_summary(store: DataFrame) -> DataFrame:
    """Return one row with the mean affinity for each section, weighting all users equally."""
    mean_exprs = {
        f"avg_{name}": mean(f"ratio_{name}", "decimal(5,3)") for name in SECTIONS
    }
    return aggregate(store, **mean_exprs)


def persona_profile(store: DataFrame) -> DataFrame:
    """Return each persona's mean propensity scores and key behavioural metrics."""
    return aggregate(
        store,
        "persona_label",
        users="count(*)",
        **{
            f"avg_{name}": mean(score, "decimal(6,3)")
            for name, score in SCORE_NAMES.items()
        },
        avg_ratio_sports=mean("ratio_sports", "decimal(5,3)"),
        avg_ratio_celebrity=mean("ratio_celebrity", "decimal(5,3)"),
        avg_comments=mean("total_comments", "decimal(11,1)"),
        avg_conversion=mean("conversion_rate", "decimal(5,3)"),
        avg_bounce=mean("bounce_rate", "decimal(5,3)"),
    ).orderBy(asc_nulls_last("persona_label"))


def top_users(
    store: DataFrame, persona: str, by: str = "total_sessions", k: int = 10
) -> DataFrame:
    """Return the top ``k`` users of a persona, ranked by the column ``by`` in descending order."""
    columns = ["user_id", by, "open_rate", "total_billing_cycles", SCORE_NAMES["sub"]]
    persona_users = store.filter(f"persona_label = {literal(persona)}")
    persona_users = persona_users.selectExpr(*dict.fromkeys(columns), "persona_label")
    return top_k_rows(persona_users, k, desc(by), "user_id")


def feature_percentiles(store: DataFrame) -> DataFrame:
    """Approximate each model feature's percentiles per persona with mergeable quantile sketches."""
    fractions = f"array({literals(PERCENTILES.values())})"
    stats_structs = ", ".join(
        f"named_struct('feature', '{name}', 'value_count', count({name}),"
        f" 'min_value', double(min({name})), 'max_value', double(max({name})),"
        f" 'cuts', percentile_approx(double({name}), {fractions}, {PERCENTILE_ACCURACY}))"
        for name in MODEL_FEATURES
    )
    persona_stats = aggregate(store, "persona_label", spreads=f"array({stats_structs})")
    percentile_exprs = [
        f"cuts[{index}] AS {name}" for index, name in enumerate(PERCENTILES)
    ]
    return persona_stats.selectExpr("persona_label", "inline(spreads)").selectExpr(
        "persona_label",
        "feature",
        "value_count",
        "min_value",
        *percentile_exprs,
        "max_value",
    )


def persona_reach(events: DataFrame, store: DataFrame) -> DataFrame:
    """Estimate distinct devices and users per persona, section and period (each month and 'all').

    HLL sketches ignore duplicates, so the events need no deduplication. All-time estimates come
    from merging the monthly sketches, which avoids a second scan.
    """
    hits = events.selectExpr("user_id", "user_pseudo_id", "page_category", "event_date")
    personas = store.filter("persona_label IS NOT NULL").selectExpr(
        "user_id", "persona_label"
    )
    # Hash the ids because hll_sketch_agg ignores empty strings.
    monthly = aggregate(
        lookup_join(hits, personas, "user_id", spread_by="user_pseudo_id, event_date"),
        "coalesce(persona_label, 'unassigned') AS persona_label",
        "page_category",
        "trunc(event_date, 'month') AS month",
        hits="count(*)",
        devices=f"hll_sketch_agg(xxhash64(user_pseudo_id), {SKETCH_BITS})",
        users=f"hll_sketch_agg(if(user_id IS NULL, NULL, xxhash64(user_id)), {SKETCH_BITS})",
    )
    periods = project(
        monthly, "*", period="explode(array(date_format(month, 'yyyy-MM'), 'all'))"
    )
    return aggregate(
        periods,
        "persona_label",
        "page_category",
        "period",
        delivered_rows="sum(hits)",
        approx_devices=_merged_estimate_expr("devices"),
        approx_users=_merged_estimate_expr("users"),
    )


def _merged_estimate_expr(sketch_column: str) -> str:
    """Return an aggregate expression that merges HLL sketches and estimates the distinct count.

    The estimate of an unmerged sketch depends on insertion order. Unioning the sketch with itself
    forces a register-only estimate, so the result does not depend on the file layout.
    """
    merged = f"hll_union_agg({sketch_column})"
    return f"hll_sketch_estimate(hll_union({merged}, {merged}))"
