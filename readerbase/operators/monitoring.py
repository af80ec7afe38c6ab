"""Data and model drift checks. They flag alerts but never fail the pipeline.

Large tables are aggregated first, so windows only process one row per day, feature, persona or run.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from readerbase.functions import literal, percent
from readerbase.operators.frames import aggregate, project, union_all
from readerbase.settings import DEFAULTS, QualitySettings
from readerbase.sources.store_schema import FEATURE_TYPES, MODEL_FEATURES

# Feature store predicates indicating that a source has data for a reader.
SOURCE_SIGNALS = {
    "web": "total_sessions > 0",
    "subscription": "has_subscription",
    "email": "open_rate > 0",
    "social": "total_comments > 0",
    "commerce": "total_affiliate_clicks > 0",
    "demographic": "age_score > 0",
}


def load_size_deviation(
    feeds: Mapping[str, DataFrame], settings: QualitySettings = DEFAULTS.quality
) -> DataFrame:
    """Return each feed's daily row counts, flagging excessive changes from the previous load."""
    load_rows = union_all(
        project(df, table_name=literal(name), load_date="date(created_at)")
        for name, df in feeds.items()
    )
    loads = project(
        aggregate(load_rows, "table_name", "load_date", row_count="count(*)"),
        "*",
        previous_row_count="lag(row_count) OVER (PARTITION BY table_name ORDER BY load_date)",
    )
    change = "(row_count - previous_row_count)"
    max_change = f"{literal(settings.max_load_change)} * previous_row_count"
    return project(
        loads,
        "*",
        relative_change=f"{change} / previous_row_count",
        alert=f"coalesce(abs({change}) > {max_change}, false)",
    )


def feature_coverage(
    store: DataFrame, settings: QualitySettings = DEFAULTS.quality
) -> DataFrame:
    """Return the percentage of readers each source covers, with web and demographic alerts."""
    thresholds = {
        "web": settings.min_web_coverage,
        "demographic": settings.min_demographic_coverage,
    }
    covered = {
        source: f"count_if({predicate})" for source, predicate in SOURCE_SIGNALS.items()
    }
    return aggregate(
        store,
        **{
            f"{source}_pct": percent(count, "count(*)")
            for source, count in covered.items()
        },
        **{
            f"{source}_alert": f"count(*) = 0 OR {covered[source]} < {literal(threshold)} * count(*)"
            for source, threshold in thresholds.items()
        },
    )


def persona_drift(
    previous: DataFrame,
    current: DataFrame,
    settings: QualitySettings = DEFAULTS.quality,
) -> DataFrame:
    """Compare each persona's share of labelled readers. Added and removed personas also alert."""
    labels = project(previous, "persona_label", is_current="false").unionByName(
        project(current, "persona_label", is_current="true")
    )
    persona_counts = aggregate(
        labels,
        "persona_label",
        previous_users="count(persona_label) FILTER (WHERE NOT is_current)",
        current_users="count(persona_label) FILTER (WHERE is_current)",
    ).filter("previous_users + current_users > 0")
    totals = project(
        persona_counts,
        "*",
        previous_total="greatest(sum(previous_users) OVER (), 1)",
        current_total="greatest(sum(current_users) OVER (), 1)",
    )
    # Cross-multiply the two shares so that the threshold comparison is exact.
    before = (
        "CAST(previous_users AS decimal(12,0)) * CAST(current_total AS decimal(12,0))"
    )
    after = (
        "CAST(current_users AS decimal(12,0)) * CAST(previous_total AS decimal(12,0))"
    )
    threshold = literal(settings.max_persona_change)
    return project(
        totals,
        "persona_label",
        "previous_users",
        "current_users",
        previous_share="previous_users / previous_total",
        current_share="current_users / current_total",
        relative_change=f"try_divide(double({after} - {before}), double({before}))",
        alert=f"previous_users = 0 OR abs({after} - {before}) > {threshold} * {before}",
    )


def feature_drift(
    previous: DataFrame,
    current: DataFrame,
    settings: QualitySettings = DEFAULTS.quality,
) -> DataFrame:
    """Compare model feature means between two feature stores, alerting if too many drifted."""
    means = _feature_means(previous, "previous_mean").join(
        _feature_means(current, "current_mean"), "feature"
    )
    change = "try_divide(current_mean - previous_mean, abs(previous_mean))"
    # Round to 12 places to absorb floating-point error, so a change equal to the threshold passes.
    exceeds_threshold = (
        f"round(abs({change}), 12) > {literal(settings.max_feature_change)}"
    )
    drift = project(
        means,
        "*",
        relative_change=change,
        drifted=f"coalesce({exceeds_threshold}, current_mean <> 0)",
    )
    return project(
        drift, "*", alert=f"count_if(drifted) OVER () > {settings.max_drifted_features}"
    )


def _feature_means(store: DataFrame, output_col: str) -> DataFrame:
    """Return feature means with nulls as 0. Sums are exact, so offsetting values give exactly 0."""
    sums = ", ".join(
        (
            f"'{feature}', double(sum(int({feature})))"
            if FEATURE_TYPES[feature] == "boolean"
            else f"'{feature}', double(sum({feature}))"
        )
        for feature in MODEL_FEATURES
    )
    totals = aggregate(store, size="greatest(count(*), 1)", sums=f"map({sums})")
    per_feature = totals.selectExpr("size", "explode(sums) AS (feature, total)")
    return project(per_feature, "feature", **{output_col: "coalesce(total, 0D) / size"})


def run_alerts(
    runs: DataFrame, settings: QualitySettings = DEFAULTS.quality
) -> DataFrame:
    """Flag runs whose silhouette score dropped or whose runtime far exceeds the prior average."""
    prior_window = (
        "OVER (ORDER BY run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    history = project(
        runs,
        "run_id",
        "runtime_seconds",
        silhouette_drop=f"last_value(silhouette, true) {prior_window} - silhouette",
        earlier_seconds=f"sum(runtime_seconds) {prior_window}",
        earlier_runs=f"count(runtime_seconds) {prior_window}",
    )
    silhouette_dropped = f"silhouette_drop > {literal(settings.max_silhouette_drop)}"
    max_factor = literal(settings.max_runtime_factor)
    is_slow = f"runtime_seconds * earlier_runs > {max_factor} * earlier_seconds"
    return project(
        history,
        "run_id",
        "silhouette_drop",
        silhouette_alert=f"coalesce({silhouette_dropped}, false)",
        mean_earlier_runtime="try_divide(earlier_seconds, earlier_runs)",
        runtime_alert=f"coalesce({is_slow}, false)",
    )
