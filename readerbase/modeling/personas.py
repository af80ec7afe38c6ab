"""Cluster interpretation: dominant features, persona labels and feature importance."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from readerbase.functions import double, literal, literals
from readerbase.modeling.scaling import FEATURE_VECTOR_EXPR, Scaler
from readerbase.operators.frames import aggregate, from_records, project
from readerbase.settings import DEFAULTS, NamingRule, PersonaSettings
from readerbase.sources.store_schema import MODEL_FEATURES

# Values equal to this many decimal places count as ties, since some features duplicate others.
TIE_DECIMAL_PLACES = 9
_FEATURE_NAMES_EXPR = f"array({literals(MODEL_FEATURES)})"


def label_centroids(
    centroids: DataFrame, settings: PersonaSettings = DEFAULTS.personas
) -> DataFrame:
    """Add ``persona_label`` and ``rule_score`` based on each row's ``centroid`` of z-scores.

    A rule applies when its lead feature is positive and dominant. Its score is the lead value plus
    half the mean of its supporting values. The highest score wins; ties go to the earlier rule.
    """
    rule_scores = ", ".join(
        _rule_score_expr(rule, rule_index, settings.dominant_features)
        for rule_index, rule in enumerate(settings.naming_rules)
    )
    return project(
        project(centroids, "*", best_bid=f"array_max(array({rule_scores}))"),
        *centroids.columns,
        persona_label=f"coalesce(best_bid.label, {literal(settings.default_label)})",
        rule_score="best_bid.score",
    )


def _rule_score_expr(rule: NamingRule, rule_index: int, num_dominant: int) -> str:
    lead_index = MODEL_FEATURES.index(rule.lead)
    lead = f"centroid[{lead_index}]"
    lead_rank = f"size(filter(centroid, (z, i) -> z > {lead} OR (z = {lead} AND i < {lead_index})))"
    supporting = [
        f"centroid[{MODEL_FEATURES.index(name)}]" for name in rule.supporting
    ] or ["0"]
    score = f"{lead} + ({' + '.join(supporting)}) / {len(supporting)} / 2"
    score_struct = (
        f"named_struct('rounded', round({score}, {TIE_DECIMAL_PLACES}), 'precedence', {-rule_index},"
        f" 'label', {literal(rule.label)}, 'score', {score})"
    )
    return f"if({lead} > 0 AND {lead_rank} < {num_dominant}, {score_struct}, NULL)"


def label_logged_centroids(
    runs: DataFrame, settings: PersonaSettings = DEFAULTS.personas
) -> DataFrame:
    """Return the persona label for every centroid of every run in the run log."""
    centroids = runs.selectExpr(
        "run_id", "posexplode(centroids) AS (cluster_id, centroid)"
    )
    return label_centroids(centroids, settings).drop("centroid")


def describe_centroids(
    spark: SparkSession,
    centroids: np.ndarray,
    settings: PersonaSettings = DEFAULTS.personas,
) -> list[Row]:
    """Return each centroid's ``persona_label`` and ``top_features`` names, in input order."""
    records = [{"centroid": centroid} for centroid in centroids.tolist()]
    ranked = f"sort_array(transform(centroid, (z, i) -> struct(-round(z, {TIE_DECIMAL_PLACES}), i AS at)))"
    top_entries = f"slice({ranked}, 1, {settings.dominant_features})"
    labeled_df = label_centroids(
        from_records(spark, records, "centroid array<double>"), settings
    )
    top_features = f"transform({top_entries}, entry -> {_FEATURE_NAMES_EXPR}[entry.at])"
    return project(labeled_df, "persona_label", top_features=top_features).collect()


def cluster_top_features(
    readers: DataFrame, scaler: Scaler, top_n: int = DEFAULTS.personas.dominant_features
) -> DataFrame:
    """Return each stored cluster's ``top_n`` features, ranked by mean z-score."""
    mean, std = (
        f"array({', '.join(map(double, values))})"
        for values in (scaler.mean, scaler.std)
    )
    mean_z = f"coalesce(try_divide(mean - {mean}[position], {std}[position]), 0D)"
    window_spec = f"PARTITION BY cluster_id ORDER BY round(mean_z, {TIE_DECIMAL_PLACES}) DESC, position"
    ranked_df = project(_cluster_moments(readers), "*", mean_z=mean_z).selectExpr(
        "cluster_id",
        f"row_number() OVER ({window_spec}) AS rank",
        f"{_FEATURE_NAMES_EXPR}[position] AS feature",
        "mean_z",
        "users",
    )
    return ranked_df.filter(f"rank <= {top_n}")


def feature_importance(readers: DataFrame) -> DataFrame:
    """Rank the model features by the fraction of their variance the stored clusters explain.

    This is the correlation ratio over the clustered readers; it is 0 for a constant feature.
    """
    feature_window = "OVER (PARTITION BY position)"
    overall_mean = f"sum(users * mean) {feature_window} / sum(users) {feature_window}"
    variance_df = aggregate(
        project(_cluster_moments(readers), "*", overall=overall_mean),
        "position",
        between="sum(users * pow(mean - overall, 2))",
        within="sum(users * variance)",
        varies="min(lowest) < max(highest)",
    )
    scored_df = project(
        variance_df,
        "position",
        importance="if(varies, between / (between + within), 0D)",
    )
    rank_order = f"ORDER BY round(importance, {TIE_DECIMAL_PLACES}) DESC, position"
    return scored_df.selectExpr(
        f"{_FEATURE_NAMES_EXPR}[position] AS feature",
        "importance",
        f"row_number() OVER ({rank_order}) AS rank",
    )


def _cluster_moments(readers: DataFrame) -> DataFrame:
    """Return one row of unscaled statistics per stored cluster and feature ``position``."""
    values_df = readers.filter("cluster_id IS NOT NULL").selectExpr(
        "cluster_id", f"posexplode({FEATURE_VECTOR_EXPR}) AS (position, value)"
    )
    return aggregate(
        values_df,
        "cluster_id",
        "position",
        users="count(*)",
        mean="avg(value)",
        variance="var_pop(value)",
        lowest="min(value)",
        highest="max(value)",
    )
