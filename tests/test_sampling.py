"""Tests for sample sizes, uniformity, partitioning independence and approximation error bounds."""

import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from readerbase.operators import audience_reports, sampling
from readerbase.plans import campaigns, reports
from readerbase.sources.schemas import USER_ACCOUNTS, WEB_EVENTS
from readerbase.sources.store_schema import MODEL_FEATURES, PRIOR_STORE
from tests.support import collect_by_key, read_feed, values

parametrize_data_dirs = pytest.mark.parametrize(
    "folder", ["data_dir", "awkward_dir"], indirect=True
)


@pytest.fixture
def folder(request):
    return request.getfixturevalue(request.param)


def readers(spark, count, num_partitions=4):
    persona_expr = "elt(int(id % 50) + 1, 'a', 'a', 'b')"
    return spark.range(0, count, 1, num_partitions).selectExpr(
        "concat('user-', id) AS user_id",
        "id",
        f"if(id % 50 < 3, {persona_expr}, NULL) AS persona",
    )


def assert_within_binomial_bounds(successes, trials, probability):
    assert abs(successes - trials * probability) <= 4 * math.sqrt(
        trials * probability * (1 - probability)
    )


@parametrize_data_dirs
def test_panel_and_groups_cover_each_account_once_with_exact_sizes(spark, folder):
    account_ids = {account["user_id"] for account in read_feed(folder, USER_ACCOUNTS)}
    panel = collect_by_key(campaigns.sample_exact(spark, folder))
    size = len(account_ids) * 35 // 100
    assert set(panel) == account_ids and {row.panel_size for row in panel.values()} == {
        size
    }
    assert sum(row.selected for row in panel.values()) == size

    groups = collect_by_key(campaigns.allocate_proportional(spark, folder))
    sizes = [
        round(Fraction(len(account_ids) * weight, 1009))
        for weight in campaigns.GROUP_WEIGHTS
    ]
    sizes[0] += len(account_ids) - sum(sizes)
    assert set(groups) == account_ids
    assert {row.total_users for row in groups.values()} == {len(account_ids)}
    assert Counter(row.group_no for row in groups.values()) == Counter(
        dict(enumerate(sizes, 1))
    )


@parametrize_data_dirs
def test_campaign_quotas_are_filled_in_priority_order(spark, folder):
    rates = {
        "loyalist": Fraction(97, 100),
        "subscription_focused": Fraction(72, 100),
        "other": 1,
    }
    labels = {
        row["user_id"]: row["persona_label"] for row in read_feed(folder, PRIOR_STORE)
    }
    results = collect_by_key(campaigns.sample_quota(spark, folder))
    strata = {
        user: label if label in rates else "other" for user, label in labels.items()
    }
    assert {user: row.stratum for user, row in results.items()} == strata
    remaining = len(labels) // 10
    for stratum, rate in rates.items():
        members = [row for row in results.values() if row.stratum == stratum]
        quota = min(round(rate * len(members)), remaining)
        remaining -= quota
        assert all(row.quota == quota for row in members)
        assert sum(row.selected for row in members) == quota


@pytest.mark.parametrize(
    ("fraction", "expected"),
    [(0.2, {"b": 2, "a": 8, "other": 40}), (0.02, {"b": 2, "a": 3})],
)
def test_quotas_round_half_to_even_and_are_capped_by_total_sample_size(
    spark, fraction, expected
):
    rates = {"b": 0.5, "a": 0.75}
    sample_df = sampling.sample_quota(
        readers(spark, 250), "user_id", "persona", rates, fraction
    )
    assert Counter(values(sample_df.filter("selected"), "stratum")) == expected


@pytest.mark.parametrize(
    ("total", "weights", "sizes"),
    [
        (100, campaigns.GROUP_WEIGHTS, [49, 15, 10, 10, 8, 3, 3, 1, 1]),
        (1_000, campaigns.GROUP_WEIGHTS, [501, 153, 100, 96, 76, 29, 28, 11, 6]),
        (5, [1, 1], [3, 2]),
        (3, [1] * 5, [0, 0, 1, 1, 1]),
    ],
)
def test_allocate_group_sizes(total, weights, sizes):
    assert sampling.allocate_group_sizes(total, weights) == sizes


@pytest.mark.parametrize(
    ("wanted", "size"), [(0.29, 29), (1.0, 100), (1, 1), (0, 0), (500, 100)]
)
def test_sample_exact_accepts_fraction_or_row_count(spark, wanted, size):
    panel = sampling.sample_exact(readers(spark, 100), "user_id", wanted).collect()
    assert sum(row.selected for row in panel) == panel[0].panel_size == size


def test_samples_are_uniform_independent_and_deterministic(spark, at_scale):
    def sample_ids(df, seed=42):
        sample_df = sampling.sample_exact(df, "user_id", 0.35, seed)
        return set(values(sample_df.filter("selected"), "id"))

    readers_df = readers(spark, 20_000)
    selected = sample_ids(readers_df)
    assert len(selected) == 7_000
    assert selected == sample_ids(readers_df.orderBy("user_id").repartition(3))
    for start in range(0, 20_000, 4_000):
        assert_within_binomial_bounds(
            len(selected & set(range(start, start + 4_000))), 4_000, 0.35
        )
    assert_within_binomial_bounds(
        len(selected & sample_ids(readers_df, seed=43)), 7_000, 0.35
    )
    split_df = sampling.allocate_proportional(readers_df, "user_id", [1, 1])
    assert_within_binomial_bounds(
        len(selected & set(values(split_df.filter("group_no = 1"), "id"))), 7_000, 0.5
    )


def test_weighted_assignment_follows_weights_and_is_independent_of_other_rows(spark):
    weights = {
        "a": {"x": 1, "never": 0, "y": 3},
        "b": {"x": 1},
        None: {"x": 0.9, "y": 0.1},
    }

    def get_assignments(count):
        df = sampling.assign_weighted(
            readers(spark, count), "user_id", "persona", weights, "pick"
        )
        return values(df, "id", "persona", "pick")

    assignments = get_assignments(50_000)
    counts = Counter((persona, pick) for _, persona, pick in assignments)
    assert len(counts) == 5 and counts["b", "x"] == 1_000
    assert_within_binomial_bounds(counts["a", "x"], 2_000, 0.25)
    assert_within_binomial_bounds(counts[None, "y"], 47_000, 0.1)
    assert set(get_assignments(500)) < set(assignments)


@parametrize_data_dirs
def test_platform_assignment_follows_persona_probabilities(spark, folder):
    groups = {
        "loyalist": 1,
        "sports_focused": 1,
        "social_engager": 2,
        "celebrity_entertainment": 2,
    }
    store = read_feed(folder, PRIOR_STORE)
    expected = {
        reader["user_id"]: groups.get(reader["persona_label"], 3) for reader in store
    }
    assignments = collect_by_key(campaigns.assign_weighted(spark, folder))
    assert {user: row.weight_group for user, row in assignments.items()} == expected
    for group, probabilities in campaigns.PLATFORM_PROBABILITIES.items():
        platforms = [
            row.platform for row in assignments.values() if row.weight_group == group
        ]
        for platform, probability in probabilities.items():
            assert_within_binomial_bounds(
                platforms.count(platform), len(platforms), probability
            )


@parametrize_data_dirs
def test_approx_percentiles_are_within_rank_error_bounds(spark, folder):
    groups = defaultdict(list)
    for reader in read_feed(folder, PRIOR_STORE):
        for feature in MODEL_FEATURES:
            non_null = [] if reader[feature] is None else [float(reader[feature])]
            groups[reader["persona_label"], feature] += non_null
    results = reports.approx_feature_percentiles(spark, folder).collect()
    assert len(results) == len(groups)
    for row in results:
        observed = groups[row.persona_label, row.feature]
        min_max = (min(observed, default=None), max(observed, default=None))
        assert (row.value_count, row.min_value, row.max_value) == (
            len(observed),
            *min_max,
        )
        for name, quantile in {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            assert row[name] in (observed or [None])
            assert sum(x < row[name] for x in observed) <= (quantile + 0.005) * len(
                observed
            )
            assert sum(x <= row[name] for x in observed) >= (quantile - 0.005) * len(
                observed
            )


@parametrize_data_dirs
def test_approx_reach_is_close_to_exact_distinct_counts(spark, folder):
    personas = {
        row["user_id"]: row["persona_label"] for row in read_feed(folder, PRIOR_STORE)
    }
    groups = defaultdict(list)
    for event in read_feed(folder, WEB_EVENTS):
        persona = personas.get(event["user_id"])
        for period in ("all", f"{event['event_date']:%Y-%m}"):
            key = (
                "unassigned" if persona is None else persona,
                event["page_category"],
                period,
            )
            groups[key].append(event)
    results = reports.approx_persona_reach(spark, folder).collect()
    assert len(results) == len(groups)
    for row in results:
        events = groups[row[:3]]
        devices, users = (
            {event[col] for event in events} for col in ("user_pseudo_id", "user_id")
        )
        assert row.delivered_rows == len(events)
        assert row[4:] == pytest.approx((len(devices), len(users - {None})), rel=0.03)


def test_large_audience_reach_is_accurate_regardless_of_duplicates_and_partitioning(
    spark,
):
    events_df = spark.range(0, 600_000, 1, 1).selectExpr(
        "string(id % 90000) AS user_id",
        "string(id % 250000) AS user_pseudo_id",
        "'sports' AS page_category",
        "date_add(DATE '2026-01-01', int(id DIV 5000)) AS event_date",
    )
    empty_store_df = spark.range(0).selectExpr(
        "string(id) AS user_id", "'none' AS persona_label"
    )
    reach = collect_by_key(
        audience_reports.persona_reach(events_df, empty_store_df), "period"
    )
    assert reach["all"][3:] == pytest.approx((600_000, 250_000, 90_000), rel=0.03)
    doubled_df = audience_reports.persona_reach(
        events_df.union(events_df).repartition(5), empty_store_df
    )
    assert all(row[4:] == reach[row.period][4:] for row in doubled_df.collect())
