"""Activation of personas and scores: lookups, the serving cache and marketing lists."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from readerbase.functions import first_match, literal, literals
from readerbase.operators.frames import aggregate, project
from readerbase.operators.joins import lookup_join
from readerbase.operators.ranking import rank_rows
from readerbase.settings import DEFAULTS, PersonaSettings, Settings, SourceSettings
from readerbase.sources.store_schema import SCORE_COLUMNS

CACHE_PAYLOAD_COLUMNS = ("user_id", "persona_label", "cluster_id", *SCORE_COLUMNS)


def cold_start_label(personas: PersonaSettings = DEFAULTS.personas) -> str:
    """Return a SQL expression over the store for the first matching cold-start rule's label."""
    cases = [(f"({rule.condition})", rule.label) for rule in personas.cold_start_rules]
    return first_match(cases, personas.cold_start_label)


def cold_start_personas(store: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Label readers with too few sessions to cluster; ``priority`` is the matched rule's number."""
    rules = settings.personas.cold_start_rules
    priority_cases = [
        (f"({rule.condition})", priority)
        for priority, rule in enumerate(rules, start=1)
    ]
    return project(
        store.filter(f"total_sessions < {settings.clustering.min_sessions}"),
        "user_id",
        persona_label=cold_start_label(settings.personas),
        priority=first_match(priority_cases, len(rules) + 1),
    )


def lookup_personas(
    requests: DataFrame, store: DataFrame, personas: PersonaSettings = DEFAULTS.personas
) -> DataFrame:
    """Return the stored persona for each requested user id, falling back to a cold-start label."""
    requested_ids_df = requests.filter("request_type = 'lookup'").selectExpr(
        "request_id", "posexplode(user_ids) AS (id_index, user_id)"
    )
    personas_df = project(
        store,
        "user_id",
        "persona_label",
        *SCORE_COLUMNS,
        fallback=cold_start_label(personas),
    )
    return project(
        lookup_join(
            requested_ids_df, personas_df, "user_id", spread_by="request_id, id_index"
        ),
        "request_id",
        "id_index",
        "user_id",
        persona_label=f"coalesce(persona_label, fallback, {literal(personas.cold_start_label)})",
        is_cold_start="persona_label IS NULL",
        **{
            score: f"if(persona_label IS NULL, NULL, {score})"
            for score in SCORE_COLUMNS
        },
    )


def build_cache_entries(
    store: DataFrame, tenant: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a cache entry per labelled reader: key, JSON persona and scores, and expiry time."""
    expires_at = settings.run_time + timedelta(seconds=settings.cache_ttl_seconds)
    return project(
        store.filter("persona_label IS NOT NULL"),
        cache_key=f"concat({literal(f'persona:{tenant}:')}, user_id)",
        user_id="user_id",
        payload=f"to_json(struct({', '.join(CACHE_PAYLOAD_COLUMNS)}), map('ignoreNullFields', 'false'))",
        expires_at=literal(expires_at),
    )


def build_audience_segment(
    store: DataFrame,
    accounts: DataFrame,
    matches: DataFrame,
    subscribers: DataFrame,
    persona: str,
    age_ranges: Sequence[str],
    min_score: float,
    settings: SourceSettings = DEFAULTS.sources,
) -> DataFrame:
    """Select existing push-enabled accounts by persona, age and minimum subscription propensity."""
    score_column = "subscription_propensity_score"
    candidates_df = store.filter(
        f"persona_label = {literal(persona)} AND {score_column} >= {literal(min_score)}"
    )
    age_matches_df = matches.filter(
        f"match_confidence >= {literal(settings.min_match_confidence)}"
        f" AND age_range IN ({literals(age_ranges)})"
    )
    push_enabled_df = aggregate(
        subscribers.filter("push_opted_in AND push_is_active"),
        "user_id",
        push_subscriptions="count(*)",
    )
    return (
        candidates_df.selectExpr("user_id", score_column)
        .join(push_enabled_df, "user_id")
        .join(age_matches_df.selectExpr("user_id").distinct(), "user_id", "left_semi")
        .join(accounts, "user_id", "left_semi")
    )


def churn_watchlist(
    store: DataFrame,
    subscriptions: DataFrame,
    as_of: date = DEFAULTS.as_of,
    horizon_days: int = 30,
) -> DataFrame:
    """Rank subscribers renewing within the horizon by churn score, with the amount at risk."""
    end_date = as_of + timedelta(days=horizon_days)
    due_df = subscriptions.filter(
        f"status = 'active' AND next_billing_date BETWEEN {literal(as_of)} AND {literal(end_date)}"
    )
    renewals_df = aggregate(
        due_df,
        "user_id",
        next_renewal="min(next_billing_date)",
        amount_at_risk="CAST(sum(amount) AS decimal(20,2))",
    )
    score_column = "churn_propensity_score"
    scored_df = store.filter(f"{score_column} IS NOT NULL").selectExpr(
        "user_id", "persona_label", score_column
    )
    return rank_rows(
        scored_df.join(renewals_df, "user_id"), [desc(score_column), "user_id"]
    ).rows
