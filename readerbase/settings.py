"""Configuration settings and their defaults. Tenants can override any of them in a TOML file."""

from __future__ import annotations

import math
import tomllib
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, fields, is_dataclass, replace
from datetime import date, datetime, time
from typing import Any


def _require_unit_sum(description: str, weights: Iterable[float]) -> None:
    total = math.fsum(abs(weight) for weight in weights)
    if not math.isclose(total, 1.0, abs_tol=1e-9):
        raise ValueError(
            f"the magnitudes of the {description} must sum to 1, not {total:g}"
        )


@dataclass(frozen=True)
class SourceSettings:
    """Settings for feed delivery and for interpreting feed rows."""

    # Whether a weekly delivery contains only new data rather than the full history.
    incremental: bool = False
    # Whether features include rows linked to an account by device or email (identity stitching).
    stitch: bool = True
    medium_open_rate: float = 0.15
    high_open_rate: float = 0.35
    min_match_confidence: float = 0.70
    bounce_below_msec: int = 10_000
    visit_gap_minutes: int = 30
    # How long a visit stays in streaming state for late events. Later ones update the stored table.
    visit_lateness_hours: int = 24
    look_back_days: int = 3


@dataclass(frozen=True)
class SelectionWeights:
    """Metric weights used to rank candidate models."""

    silhouette: float = 0.4
    interpretability: float = 0.4
    stability: float = 0.2

    def __post_init__(self) -> None:
        _require_unit_sum("selection weights", vars(self).values())


@dataclass(frozen=True)
class ClusteringSettings:
    """Clustering eligibility, hyperparameters and quality thresholds for publishing."""

    min_sessions: int = 5
    algorithm: str = "bisecting_kmeans"
    clusters: int = 9
    seed: int = 42
    restarts: int = 3
    candidate_algorithms: tuple[str, ...] = ("bisecting_kmeans", "gmm")
    k_min: int = 5
    k_max: int = 15
    selection_weights: SelectionWeights = SelectionWeights()
    silhouette_sample: int = 50_000
    min_silhouette: float = 0.30
    min_stability: float = 0.80
    min_cluster_share: float = 0.005
    # Number of micro-clusters used to initialize a fit, raised to twelve per cluster if needed.
    anchors: int = 192
    # A fit converges when an iteration reassigns at most ``settled_share`` of the readers or, for a
    # Gaussian mixture, improves per-reader log-likelihood by less than ``settled_gain``. Failing to
    # converge within ``max_passes`` iterations is an error.
    settled_share: float = 0.005
    settled_gain: float = 0.01
    max_passes: int = 100
    # Expected anchors in a minimum-share cluster; sets the sample size for density-based discovery.
    anchors_per_group: float = 3

    def __post_init__(self) -> None:
        if not 2 <= self.k_min <= self.k_max:
            raise ValueError("the cluster range needs 2 <= k_min <= k_max")
        if min(self.clusters, self.restarts, self.max_passes) < 1:
            raise ValueError("clusters, restarts and max_passes must be at least 1")

    @property
    def seeds(self) -> range:
        """Return one random seed per restart."""
        return range(self.seed, self.seed + self.restarts)


@dataclass(frozen=True)
class NamingRule:
    """A cluster may be named ``label`` when ``lead`` is one of its dominant features."""

    label: str
    lead: str
    supporting: tuple[str, ...] = ()


@dataclass(frozen=True)
class ColdStartRule:
    """A cold-start reader is assigned ``label`` when the SQL ``condition`` is true."""

    label: str
    condition: str


@dataclass(frozen=True)
class PropensityWeights:
    """Signed weights for z-scored ``features`` and for proximity to each persona in ``near``."""

    features: Mapping[str, float]
    near: Mapping[str, float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        _require_unit_sum(
            "propensity weights", [*self.features.values(), *self.near.values()]
        )


@dataclass(frozen=True)
class PersonaSettings:
    """Settings for labelling clusters and scoring readers."""

    dominant_features: int = 5
    default_label: str = "casual_reader"
    # Persona labels with their lead and supporting features; ties go to the earlier rule.
    naming_rules: tuple[NamingRule, ...] = (
        NamingRule("sports_focused", "ratio_sports", ("nl_sports_alerts",)),
        NamingRule(
            "social_engager", "total_comments", ("total_likes_given", "total_shares")
        ),
        NamingRule(
            "high_value_shopper",
            "conversion_rate",
            ("avg_transaction_value", "total_affiliate_clicks"),
        ),
        NamingRule(
            "loyalist", "total_billing_cycles", ("account_age_days", "open_rate")
        ),
        NamingRule(
            "subscription_focused",
            "newsletter_count",
            ("open_rate", "click_through_rate"),
        ),
        NamingRule(
            "celebrity_entertainment",
            "ratio_celebrity",
            ("ratio_entertainment", "total_shares"),
        ),
        NamingRule("low_engager", "bounce_rate", ("days_since_last_visit",)),
        NamingRule("occasional_buyer", "ratio_shopping", ("total_affiliate_clicks",)),
    )
    cold_start_label: str = "new_user"
    # Labels for readers not yet eligible for clustering; the first matching rule applies.
    cold_start_rules: tuple[ColdStartRule, ...] = (
        ColdStartRule("sports_cold_start", "ratio_sports > 0.5"),
        ColdStartRule(
            "celebrity_cold_start", "ratio_celebrity + ratio_entertainment > 0.5"
        ),
        ColdStartRule("subscription_cold_start", "has_subscription"),
        ColdStartRule("newsletter_cold_start", "newsletter_count > 0"),
    )
    # Weights of the three propensity scores.
    subscription: PropensityWeights = PropensityWeights(
        {"newsletter_count": 0.30, "open_rate": 0.25, "days_since_last_visit": -0.25},
        {"subscription_focused": 0.20},
    )
    churn: PropensityWeights = PropensityWeights(
        {
            "days_since_last_visit": 0.40,
            "bounce_rate": 0.30,
            "total_billing_cycles": -0.30,
        }
    )
    commerce: PropensityWeights = PropensityWeights(
        {"ratio_shopping": 0.35, "total_affiliate_clicks": 0.30},
        {"high_value_shopper": 0.35},
    )

    @property
    def propensities(self) -> dict[str, PropensityWeights]:
        """Return the propensity weights keyed by score column."""
        return {
            "subscription_propensity_score": self.subscription,
            "churn_propensity_score": self.churn,
            "commerce_propensity_score": self.commerce,
        }


@dataclass(frozen=True)
class QualitySettings:
    """Thresholds for validation checks and monitoring alerts."""

    min_completeness: float = 0.95
    # Expected rows per account for each table.
    coverage_targets: Mapping[str, float] = field(
        default_factory=lambda: {
            "user_accounts": 1.0,
            "identity_bridge": 0.95,
            "subscriptions": 0.10,
            "newsletter": 1.0,
            "push_subscribers": 0.35,
            "demographics": 0.70,
        }
    )
    coverage_tolerance: float = 0.02
    web_user_share: float = 0.95
    min_events_per_user: int = 5
    max_events_per_user: int = 500
    max_load_change: float = 0.20
    min_web_coverage: float = 0.90
    min_demographic_coverage: float = 0.60
    max_persona_change: float = 0.30
    max_feature_change: float = 0.20
    max_drifted_features: int = 3
    max_silhouette_drop: float = 0.05
    max_runtime_factor: float = 2.0


@dataclass(frozen=True)
class UpsellSettings:
    """Subscription offer targeting (by persona or propensity score) and its trigger web event."""

    persona: str = "subscription_focused"
    min_score: float = 0.40
    signal_event: str = "paywall_view"


@dataclass(frozen=True)
class Settings:
    """Top-level job settings. ``as_of`` replaces the system clock so reruns are reproducible."""

    as_of: date = date(2026, 6, 1)
    cache_ttl_seconds: int = 604_800
    sources: SourceSettings = SourceSettings()
    clustering: ClusteringSettings = ClusteringSettings()
    personas: PersonaSettings = PersonaSettings()
    quality: QualitySettings = QualitySettings()
    upsell: UpsellSettings = UpsellSettings()

    @property
    def run_time(self) -> datetime:
        """Return the timestamp applied to all of a run's output: midnight on ``as_of``."""
        return datetime.combine(self.as_of, time())

    @classmethod
    def from_toml(cls, text: str, **defaults: Any) -> Settings:
        """Apply a tenant's TOML overrides to the defaults. Unknown keys raise ``ValueError``."""
        return _apply_overrides(cls(**defaults), tomllib.loads(text))


def _apply_overrides(section: Any, overrides: Mapping[str, Any]) -> Any:
    unknown_keys = set(overrides) - {item.name for item in fields(section)}
    if unknown_keys:
        raise ValueError(
            f"unknown settings for {type(section).__name__}: {sorted(unknown_keys)}"
        )
    changes = {
        name: _coerce_to_default_type(value, getattr(section, name))
        for name, value in overrides.items()
    }
    return replace(section, **changes)


def _coerce_to_default_type(value: Any, default: Any) -> Any:
    """Convert a TOML value to a dataclass or tuple if the default it overrides is one."""
    if is_dataclass(default):
        return _apply_overrides(default, value)
    if isinstance(default, tuple):
        item_type = type(default[0])
        return tuple(
            item_type(**item) if is_dataclass(item_type) else item for item in value
        )
    return value


DEFAULTS = Settings()
