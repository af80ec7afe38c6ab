"""Boundary tests for alert thresholds and quality gates."""

import pytest

from readerbase.operators import monitoring, validation
from readerbase.plans import render_sql, scoring
from readerbase.sources.schemas import SOCIAL_EVENTS
from readerbase.sources.store_schema import MODEL_RUNS, PRIOR_STORE
from tests.support import (
    make_df,
    collect_by_key,
    may_datetime,
    read_feed,
    run_sql,
    values,
    write_feeds,
)


def test_load_size_alerts_only_above_twenty_percent_deviation(spark):
    sizes = {1: 25, 2: 30, 5: 24, 6: 29, 7: 23}
    rows = [
        {"created_at": may_datetime(day, 9)}
        for day, size in sizes.items()
        for _ in range(size)
    ]
    loads_df = monitoring.load_size_deviation(
        {"social": make_df(spark, SOCIAL_EVENTS, rows)}
    )
    assert [alert for _, alert in values(loads_df, "load_date", "alert")] == [
        False
    ] * 3 + [True] * 2


def test_persona_drift_alerts_when_added_removed_or_changed_by_over_thirty_percent(
    spark,
):
    def make_store(**sizes):
        rows = [
            {"persona_label": label}
            for label, size in sizes.items()
            for _ in range(size)
        ]
        return make_df(spark, PRIOR_STORE, [*rows, {"persona_label": None}])

    previous = make_store(up=10, down=10, far=10, gone=1)
    current = make_store(up=13, down=7, far=6, new=5)
    alerts = dict(
        values(monitoring.persona_drift(previous, current), "persona_label", "alert")
    )
    assert alerts == {
        "up": False,
        "down": False,
        "far": True,
        "gone": True,
        "new": True,
    }


@pytest.mark.parametrize(("shares", "alert"), [(0, False), (1, True)])
def test_feature_drift_alerts_only_when_more_than_three_features_drift(
    spark, shares, alert
):
    before = {
        "open_rate": "0.35",
        "active_days": 10,
        "days_until_renewal": -10,
        "age_score": 1,
    }
    after = {"open_rate": "0.42", "active_days": 13, "days_until_renewal": -7}
    after["total_shares"] = shares
    stores = (make_df(spark, PRIOR_STORE, [reader]) for reader in (before, after))
    drift = collect_by_key(monitoring.feature_drift(*stores), "feature")
    assert not drift["open_rate"].drifted and drift["age_score"].drifted
    assert drift["days_until_renewal"].relative_change == pytest.approx(0.3)
    assert drift["total_shares"].relative_change is None
    assert {row.alert for row in drift.values()} == {alert}


def test_all_checks_run_and_quality_gate_reports_failures(spark):
    rows = [{}] * 98
    rows[:5] = [{"income_score": None}] * 5
    rows[5:11] = [{"has_children": None}] * 6
    row_counts = {
        "user_accounts": 100,
        "identity_bridge": 93,
        "subscriptions": 12,
        "newsletter": 102,
        "push_subscribers": 38,
        "demographics": 70,
    }
    sources = {name: spark.range(count) for name, count in row_counts.items()}
    checks_df = validation.validate_store(
        "store", make_df(spark, PRIOR_STORE, rows + [{}] * 2), sources
    )
    assert checks_df.count() == 55
    failed_subjects = values(checks_df.filter("NOT passed"), "subject")
    assert failed_subjects == ["all", "has_children", "push_subscribers"]
    with pytest.raises(
        validation.QualityGateError, match="has_children.*push_subscribers"
    ):
        validation.enforce_checks(checks_df)
    validation.enforce_checks(checks_df.filter("passed"))


@pytest.mark.parametrize(
    ("query", "approved"),
    [
        (scoring.centroid_distances, 0),
        (scoring.soft_persona_scores, 0),
        (scoring.propensity_scores, 0),
        (scoring.rescore_from_run, 1),
        (scoring.cluster_stability, 2),
        (scoring.cluster_ensemble, 2),
    ],
)
def test_returns_no_rows_with_too_few_approved_runs(
    spark, awkward_dir, tmp_path, query, approved
):
    runs = read_feed(awkward_dir, MODEL_RUNS)
    for i, run in enumerate(runs):
        run["status"] = "approved" if i < approved else "failed"
    folder = write_feeds(
        tmp_path, {MODEL_RUNS: runs, PRIOR_STORE: [{"total_sessions": 9}]}
    )
    result_df = query(spark, folder)
    assert (result_df.columns, result_df.collect()) == run_sql(
        render_sql(query.__name__), folder
    )
    assert result_df.dtypes == query(spark, awkward_dir).dtypes and result_df.isEmpty()
