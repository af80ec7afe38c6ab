"""Point-in-time backtest of churn scores against subsequent cancellations."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from readerbase.functions import literal, ratio
from readerbase.modeling.runs import Run
from readerbase.modeling.scoring import Scorer
from readerbase.operators.feature_store import NEVER_VISITED_DAYS
from readerbase.operators.frames import aggregate, project
from readerbase.operators.ranking import rank_within
from readerbase.settings import DEFAULTS, PropensityWeights
from readerbase.sources.schemas import RATE_TYPE, TIMESTAMP_TYPE

HORIZON_DAYS = 30
REPLAYED_FEATURES = {"days_since_last_visit", "bounce_rate", "total_billing_cycles"}


def churn_backtest(
    subscriptions: DataFrame,
    events: DataFrame,
    runs: DataFrame,
    cutoffs: Sequence[date],
    weights: PropensityWeights = DEFAULTS.personas.churn,
) -> DataFrame:
    """Return subscribers, 30-day cancellations and lift per cutoff and churn score decile.

    Each cutoff uses the feed rows loaded before midnight at the start of that date and the latest
    run approved by then. Cutoffs without such a run are skipped. Each feed is read once,
    regardless of the number of cutoffs.
    """
    if weights.near or not REPLAYED_FEATURES.issuperset(weights.features):
        raise ValueError(f"only weights on {sorted(REPLAYED_FEATURES)} can be replayed")
    runs_by_cutoff = _get_runs_as_of(
        runs, [literal(datetime.combine(day, time())) for day in cutoffs]
    )
    cutoffs_expr = (
        f"CAST(array({', '.join(runs_by_cutoff)}) AS array<{TIMESTAMP_TYPE}>)"
    )
    cancellations_df = aggregate(
        subscriptions.filter("canceled_at IS NOT NULL"),
        "user_id",
        cancels=_agg_per_cutoff(
            runs_by_cutoff,
            f"bool_or(canceled_at >= {{0}} AND canceled_at < {{0}} + INTERVAL {HORIZON_DAYS} DAYS)",
            "boolean",
        ),
    )
    recency_expr = "datediff(date(cutoff), get(last_days, step))"
    features_df = project(
        _active_subscribers(subscriptions, cutoffs_expr)
        .join(_web_metrics_by_cutoff(events, list(runs_by_cutoff)), "user_id", "left")
        .join(cancellations_df, "user_id", "left"),
        "user_id",
        "step",
        "total_billing_cycles",
        cutoff_date="date(cutoff)",
        days_since_last_visit=f"coalesce({recency_expr}, {NEVER_VISITED_DAYS})",
        bounce_rate=ratio("get(bounces, step)", "get(sessions, step)", RATE_TYPE),
        churned="get(cancels, step)",
    )
    scorers = [Scorer(runs.sparkSession, run) for run in runs_by_cutoff.values()]
    propensity_exprs = ", ".join(scorer.propensity(weights) for scorer in scorers)
    score_expr = f"get(CAST(array({propensity_exprs}) AS array<double>), step)"
    scored_df = project(
        features_df, "cutoff_date", "user_id", "churned", score=score_expr
    )
    ranked_df = rank_within(
        scored_df, "cutoff_date", [expr("round(score, 9)").desc(), "user_id"]
    )
    deciles_df = aggregate(
        ranked_df,
        "cutoff_date",
        "int(1 + 10 * (rank - 1) DIV group_size) AS decile",
        subscribers="count(*)",
        churned="count_if(churned)",
        mean_score="avg(score)",
    )
    cutoff_window = "OVER (PARTITION BY cutoff_date)"
    base_rate_expr = f"sum(churned) {cutoff_window} / sum(subscribers) {cutoff_window}"
    return project(
        deciles_df, "*", lift=f"try_divide(churned / subscribers, {base_rate_expr})"
    )


def _get_runs_as_of(runs: DataFrame, cutoffs: Sequence[str]) -> dict[str, Run]:
    latest_exprs = [
        f"max_by(struct(*), run_id) FILTER (WHERE started_at < {cutoff})"
        for cutoff in cutoffs
    ]
    latest_runs = (
        runs.filter("status = 'approved'").selectExpr(*latest_exprs).first()
        if cutoffs
        else ()
    )
    return {
        cutoff: Run.from_row(row) for cutoff, row in zip(cutoffs, latest_runs) if row
    }


def _agg_per_cutoff(
    cutoffs: Sequence[str], agg_template: str, element_type: str
) -> str:
    """Build a SQL array with one aggregate per cutoff, substituted for ``{0}`` in the template."""
    return f"CAST(array({', '.join(map(agg_template.format, cutoffs))}) AS array<{element_type}>)"


def _active_subscribers(versions_df: DataFrame, cutoffs_expr: str) -> DataFrame:
    """Return the users with an active subscription at each ``cutoff``, indexed by ``step``."""
    exploded_df = versions_df.selectExpr(
        "*", f"posexplode({cutoffs_expr}) AS (step, cutoff)"
    )
    latest_df = aggregate(
        exploded_df.filter("created_at < cutoff"),
        "step",
        "cutoff",
        "subscription_id",
        state="max_by(struct(user_id, status, billing_cycle_count), updated_at)",
    )
    return aggregate(
        latest_df,
        "step",
        "cutoff",
        "state.user_id",
        active="bool_or(state.status = 'active')",
        total_billing_cycles="max(state.billing_cycle_count)",
    ).filter("active")


def _web_metrics_by_cutoff(events: DataFrame, cutoffs: Sequence[str]) -> DataFrame:
    """Return per-user web metrics as arrays indexed by cutoff. Duplicate events have no effect."""
    sessions_df = aggregate(
        events.filter("user_id IS NOT NULL"),
        "user_id",
        "session_id",
        known_from="min(created_at)",
        bounced_from="min(created_at) FILTER (WHERE is_bounce)",
        last_days=_agg_per_cutoff(
            cutoffs, "max(event_date) FILTER (WHERE created_at < {0})", "date"
        ),
    )
    cutoff_indices = [str(idx) for idx in range(len(cutoffs))]
    return aggregate(
        sessions_df,
        "user_id",
        sessions=_agg_per_cutoff(
            cutoffs, "count(session_id) FILTER (WHERE known_from < {0})", "bigint"
        ),
        bounces=_agg_per_cutoff(
            cutoffs, "count(session_id) FILTER (WHERE bounced_from < {0})", "bigint"
        ),
        last_days=_agg_per_cutoff(cutoff_indices, "max(last_days[{0}])", "date"),
    )
