"""Derived columns that the target tables require but the source feeds do not provide."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from readerbase.functions import email_hash, first_match, literal
from readerbase.functions.literals import Scalar
from readerbase.operators.frames import assign
from readerbase.settings import DEFAULTS, SourceSettings
from readerbase.sources.schemas import (
    DEMOGRAPHIC_ATTRIBUTES,
    MODEL_NEWSLETTERS,
    NEWSLETTERS,
)


def with_hashed_email(accounts: DataFrame) -> DataFrame:
    """Add ``hashed_email``, the join key for third-party data."""
    return assign(accounts, hashed_email=email_hash("email"))


def with_email_tier(
    profiles: DataFrame, settings: SourceSettings = DEFAULTS.sources
) -> DataFrame:
    """Bucket the open rate into ``email_engagement_score`` (0 to 2) and ``engagement_tier``."""

    def tier_expr(tiers: Sequence[Scalar]) -> str:
        thresholds = (settings.medium_open_rate, settings.high_open_rate)
        conditions = [f"open_rate < {literal(threshold)}" for threshold in thresholds]
        return first_match(zip(conditions, tiers), tiers[-1])

    return assign(
        profiles,
        email_engagement_score=f"smallint({tier_expr([0, 1, 2])})",
        engagement_tier=tier_expr(["low", "medium", "high"]),
    )


def with_newsletter_rollup(profiles: DataFrame) -> DataFrame:
    """Add the count of ``MODEL_NEWSLETTERS`` subscriptions and a pipe-delimited list of all."""
    count_expr = " + ".join(f"int({flag})" for flag in MODEL_NEWSLETTERS)
    name_exprs = ", ".join(f"if({flag}, '{flag}', NULL)" for flag in NEWSLETTERS)
    return assign(
        profiles,
        newsletter_count=f"smallint({count_expr})",
        subscribed_newsletters=f"nullif(concat_ws('|', {name_exprs}), '')",
    )


def mask_low_confidence_matches(
    matches: DataFrame, settings: SourceSettings = DEFAULTS.sources
) -> DataFrame:
    """Flag low-confidence matches as ``excluded`` and set their demographic attributes to null."""
    is_excluded = f"match_confidence < {literal(settings.min_match_confidence)}"
    masked_exprs = {
        field.name: f"if({is_excluded}, NULL, {field.name})"
        for field in DEMOGRAPHIC_ATTRIBUTES
    }
    return assign(matches, **masked_exprs, excluded=is_excluded)
