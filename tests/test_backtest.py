"""Test the churn backtest against hand-computed results for one month of synthetic readers."""

import math
from datetime import datetime

from readerbase.plans.campaigns import churn_backtest
from readerbase.sources.schemas import SUBSCRIPTIONS, WEB_EVENTS
from readerbase.sources.store_schema import MODEL_FEATURES, MODEL_RUNS
from tests.support import assert_same_rows, may_datetime, write_feeds


def april_datetime(day):
    return datetime(2026, 4, day)


def version(user_id, timestamp, **overrides):
    timestamps = {"created_at": timestamp, "updated_at": timestamp}
    return {
        "subscription_id": user_id,
        "user_id": user_id,
        "status": "active",
        **timestamps,
        **overrides,
    }


def visit(user_id, timestamp, **overrides):
    return {
        "user_id": user_id,
        "session_id": "s",
        "event_date": timestamp.date(),
        "created_at": timestamp,
        **overrides,
    }


def test_backtest_scores_point_in_time_data_with_30_day_churn_window(spark, tmp_path):
    zeros = [0.0] * len(MODEL_FEATURES)
    model_run = {
        "started_at": april_datetime(15),
        "scaler_mean": zeros,
        "scaler_std": [
            10.0 if name == "days_since_last_visit" else 1.0 for name in MODEL_FEATURES
        ],
        "centroids": [zeros, zeros],
    }
    tables = {
        MODEL_RUNS: [model_run],
        SUBSCRIPTIONS: [
            version("ann", april_datetime(1), billing_cycle_count=1),
            version(
                "ann",
                may_datetime(30),
                status="canceled",
                canceled_at=may_datetime(30, 23),
            ),
            version("bob", april_datetime(1), billing_cycle_count=2),
            version(
                "bob", may_datetime(31), status="canceled", canceled_at=may_datetime(31)
            ),
            version("cy", may_datetime(1)),
        ],
        WEB_EVENTS: [
            visit("ann", april_datetime(21), is_bounce=True),
            visit("bob", april_datetime(26)),
            visit(
                "bob", april_datetime(30), is_bounce=True, created_at=may_datetime(1)
            ),
        ],
    }
    # The weights are 0.4 per ten inactive days, 0.3 for bounce rate and -0.3 per billing cycle.
    ann_logit = 0.4 + 0.3 - 0.3
    bob_logit = 0.2 + 0 - 0.6
    assert_same_rows(
        churn_backtest(spark, write_feeds(tmp_path, tables)).collect(),
        [
            (may_datetime(1).date(), 1, 1, 1, 1 / (1 + math.exp(-ann_logit)), 2.0),
            (may_datetime(1).date(), 6, 1, 0, 1 / (1 + math.exp(-bob_logit)), 0.0),
        ],
    )
