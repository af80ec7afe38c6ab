"""Tests for segmentation, rollback, model selection and the weekly pipeline run."""

import json
from collections import Counter
from dataclasses import replace
from datetime import date, datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from readerbase.jobs import features, segment, select, weekly
from readerbase.modeling import selection
from readerbase.operators.validation import QualityGateError
from readerbase.plans import render_sql, segmentation
from readerbase.plans.trial import create_trial_warehouse
from readerbase.settings import DEFAULTS, Settings
from readerbase.sources import schemas
from readerbase.sources.feeds import Feeds
from readerbase.sources.files import HadoopStorage
from readerbase.sources.store_schema import MODEL_COLUMNS, MODEL_FEATURES, PRIOR_STORE
from tests import audience
from tests.support import (
    SimulatedCrash,
    make_arrow_table,
    assert_same_rows,
    collect_by_key,
    read_feed,
    run_sql,
    stopped_at,
    values,
    write_feeds,
)

UNREACHABLE_SILHOUETTE_SETTINGS = Settings.from_toml(
    "[clustering]\nmin_silhouette = 1.0"
)


@pytest.fixture(scope="module")
def segmented(spark, planted_dir):
    """Segment the synthetic audience with known clusters and return the warehouse and results."""
    warehouse = create_trial_warehouse(Feeds(spark, planted_dir))
    return warehouse, segment.segment_audience(
        warehouse, warehouse.read("feature_store")
    )


def test_persona_labels_match_ground_truth_clusters(segmented):
    results = collect_by_key(segmented[1])
    cold_start_readers = [results.pop("new"), results.pop("fan")]
    assert [reader.persona_label for reader in cold_start_readers] == [
        "new_user",
        "sports_cold_start",
    ]
    for reader in cold_start_readers:
        assert reader.is_cold_start and reader.churn_propensity_score is not None
        assert reader.cluster_id is None
        assert reader.soft_persona_scores is reader.cluster_top_features is None
    for user, reader in results.items():
        assert reader.persona_label == audience.planted_group(user) and reader.published
        assert reader.algorithm_used == "bisecting_kmeans"
        assert reader.last_updated == datetime(2026, 6, 1)


def test_scores_and_top_features_match_numpy_reference(spark, data_dir):
    users, points = audience.compute_z_scores(read_feed(data_dir, PRIOR_STORE))
    results = collect_by_key(segmentation.segment_audience(spark, data_dir))
    labels = np.array([results[user].cluster_id for user in users])
    centroids = audience.compute_centroids(points, labels)
    persona_by_cluster = {
        results[user].cluster_id: results[user].persona_label for user in users
    }
    personas = np.array([persona_by_cluster[cluster] for cluster in range(9)])
    [score] = {reader.cluster_score for reader in results.values()}
    assert float(score) == pytest.approx(audience.silhouette(points, labels), abs=5e-5)

    for user, point, distances in zip(
        users, points, audience.pairwise_distances(points, centroids)
    ):
        reader, z = results[user], dict(zip(MODEL_FEATURES, point))
        proximity = {
            name: 1 / (1 + distances[personas == name].min()) for name in personas
        }
        logits = {
            "subscription": 0.30 * z["newsletter_count"]
            + 0.25 * (z["open_rate"] - z["days_since_last_visit"])
            + 0.20 * proximity.get("subscription_focused", 0),
            "churn": 0.40 * z["days_since_last_visit"]
            + 0.30 * (z["bounce_rate"] - z["total_billing_cycles"]),
            "commerce": 0.30 * z["total_affiliate_clicks"]
            + 0.35 * (z["ratio_shopping"] + proximity.get("high_value_shopper", 0)),
        }
        for name, logit in logits.items():
            actual = float(reader[f"{name}_propensity_score"])
            assert actual == pytest.approx(1 / (1 + np.exp(-logit)), abs=5e-5)
        weights = np.exp(-distances) / np.exp(-distances).sum()
        soft_scores = {name: weights[personas == name].sum() for name in personas}
        assert json.loads(reader.soft_persona_scores) == pytest.approx(soft_scores)
        top_indices = np.argsort(-centroids[reader.cluster_id].round(9), kind="stable")[
            :5
        ]
        assert json.loads(reader.cluster_top_features) == [
            MODEL_FEATURES[i] for i in top_indices
        ]


def test_segmentation_updates_only_model_columns_and_logs_run(
    spark, planted_dir, segmented
):
    warehouse, results_df = segmented
    store_df = warehouse.read("feature_store")
    prior_df = Feeds(spark, planted_dir).raw(PRIOR_STORE)
    assert values(store_df.drop(*MODEL_COLUMNS)) == values(
        prior_df.drop(*MODEL_COLUMNS)
    )
    assert values(store_df, "user_id", *MODEL_COLUMNS) == values(
        results_df, "user_id", *MODEL_COLUMNS
    )

    [run] = warehouse.read("model_runs").collect()
    assert (run.run_id, run.status, len(run.centroids)) == (1, "approved", 9)
    assert run.silhouette == results_df.first().cluster_score
    persona_counts = dict(
        values(warehouse.read(segment.RUN_PERSONAS), "persona_label", "users")
    )
    assert persona_counts == audience.PERSONA_SIZES | {
        "new_user": 1,
        "sports_cold_start": 1,
    }
    importance = dict(
        values(warehouse.read(segment.RUN_FEATURES), "feature", "importance")
    )
    assert (importance["ratio_sports"], importance["age_score"]) == pytest.approx(
        (1, 0)
    )


def test_low_silhouette_model_is_rejected_and_approved_run_can_be_restored(
    spark, planted_dir
):
    warehouse = create_trial_warehouse(Feeds(spark, planted_dir))

    def run_segmentation(settings):
        results_df = segment.segment_audience(
            warehouse, warehouse.read("feature_store"), settings
        )
        return results_df.first().published, values(warehouse.read("feature_store"))

    _, first_snapshot = run_segmentation(DEFAULTS)
    gmm_settings = Settings.from_toml("[clustering]\nclusters = 6\nalgorithm = 'gmm'")
    published, second_snapshot = run_segmentation(gmm_settings)
    assert published and second_snapshot != first_snapshot
    assert run_segmentation(UNREACHABLE_SILHOUETTE_SETTINGS) == (False, second_snapshot)
    assert values(warehouse.read("model_runs"), "status") == [
        "approved",
        "approved",
        "rejected",
    ]

    with pytest.raises(LookupError):
        segment.rescore_from_run(warehouse, 3)
    segment.rescore_from_run(warehouse, 1)
    assert values(warehouse.read("feature_store")) == first_snapshot


def test_cold_start_only_audience_is_labelled_but_not_published(spark, tmp_path):
    folder = write_feeds(tmp_path, {PRIOR_STORE: [{"has_subscription": True}]})
    [reader] = segmentation.segment_audience(spark, folder).collect()
    assert (reader.persona_label, reader.churn_propensity_score) == (
        "subscription_cold_start",
        0.5,
    )
    assert reader.cluster_score is None and not reader.published


def test_model_selection_finds_true_cluster_count(spark, planted_dir):
    candidates = segmentation.select_model(spark, planted_dir).orderBy("rank").collect()
    expected = {
        (algorithm, k)
        for algorithm in ("bisecting_kmeans", "gmm")
        for k in range(5, 16)
    }
    assert {(c.algorithm, c.k) for c in candidates} == expected
    assert [c["rank"] for c in candidates] == list(range(1, 23))
    sort_keys = [(not c.acceptable, -c.composite, c.k, c.algorithm) for c in candidates]
    assert sort_keys == sorted(sort_keys)
    for c in candidates:
        expected_composite = (
            0.4 * c.silhouette + 0.4 * c.interpretability + 0.2 * c.stability
        )
        assert c.composite == pytest.approx(expected_composite)
        assert c.acceptable == (c.stability >= 0.8 and c.min_share >= 0.005)
        assert c.selected == (c["rank"] == 1)

    users, points = audience.compute_z_scores(read_feed(planted_dir, PRIOR_STORE))
    true_silhouette = audience.silhouette(
        points, np.array([*map(audience.planted_group, users)])
    )
    assert candidates[0][:6] == pytest.approx(
        ("bisecting_kmeans", 9, true_silhouette, 1, 1, 8 / 700)
    )


def test_model_selection_resumes_after_crash_and_applies_to_later_runs(
    spark, planted_dir, monkeypatch
):
    warehouse = create_trial_warehouse(Feeds(spark, planted_dir))
    settings = Settings.from_toml("[clustering]\nk_min = 3\nk_max = 4")
    fit_calls = []
    original_fit_restarts = selection.fit_restarts

    def spy_fit_restarts(matrix, summaries, algorithm, counts, clustering):
        fit_calls.append((algorithm, counts))
        return original_fit_restarts(matrix, summaries, algorithm, counts, clustering)

    monkeypatch.setattr(selection, "fit_restarts", spy_fit_restarts)
    with stopped_at(
        monkeypatch, selection, "fit_restarts", after_calls=1
    ), pytest.raises(SimulatedCrash):
        select.select_model(warehouse, settings)
    assert select.with_selected_model(warehouse, settings) == settings
    for _ in range(2):
        assert select.select_model(warehouse, settings).count() == 4
    assert fit_calls == [("bisecting_kmeans", [3, 4]), ("gmm", [3, 4])]
    assert select.with_selected_model(warehouse, settings).clustering.clusters == 4


def test_best_model_is_deployed_and_restart_skips_completed_stages(
    spark, data_dir, monkeypatch
):
    warehouse = create_trial_warehouse(Feeds(spark, data_dir))
    settings = Settings.from_toml("[clustering]\nk_min = 7\nk_max = 10")
    with stopped_at(monkeypatch, segment, "segment_audience"), pytest.raises(
        SimulatedCrash
    ):
        select.evaluate_and_deploy(warehouse, settings)
    with stopped_at(monkeypatch, select, "discover_k"):
        with stopped_at(monkeypatch, select, "evaluate_candidates"):
            best = select.select_model(warehouse, settings).filter("selected").first()
            results_df = select.evaluate_and_deploy(warehouse, settings)
            with stopped_at(monkeypatch, segment, "segment_audience"):
                assert values(
                    select.evaluate_and_deploy(warehouse, settings)
                ) == values(results_df)

    columns = (
        "discovered_k",
        "algorithm_used",
        "k",
        "composite",
        "cluster_score",
        "published",
    )
    [(*deployed, score, published)] = set(values(results_df, *columns))
    [discovery] = warehouse.read(select.DISCOVERED_GROUPS).collect()
    assert deployed == [discovery.natural_k, best.algorithm, best.k, best.composite]
    assert float(score) == pytest.approx(best.silhouette, abs=5e-5) and published
    assert set(values(warehouse.read(select.MODEL_CANDIDATES), "sweep")) == {
        discovery.sweep
    }


def test_model_selection_skips_k_above_distinct_point_count(spark, tmp_path):
    readers = [{"total_sessions": 5 + i % 6} for i in range(30)]
    candidates_df = segmentation.select_model(
        spark, write_feeds(tmp_path, {PRIOR_STORE: readers})
    )
    assert values(candidates_df, "k") == [5, 5, 6, 6]
    assert all(
        None not in candidate.asDict().values() for candidate in candidates_df.collect()
    )


def write_reference_stitched_feeds(warehouse, folder):
    """Write the loaded tables to `folder` as feeds, with user ids resolved by the reference SQL."""
    loaded_rows = {
        table: warehouse.read(table.name).toArrow().to_pylist()
        for table in schemas.FEEDS
    }
    write_feeds(folder, loaded_rows)
    query_names = {
        schemas.WEB_EVENTS: "stitch_web_events",
        schemas.NEWSLETTER: "refresh_newsletter",
        schemas.DEMOGRAPHICS: "refresh_demographics",
    }
    for table, query_name in query_names.items():
        user_id_by_key = {
            key: user for key, user, *_ in run_sql(render_sql(query_name), folder)[1]
        }
        rows = [
            row | {"user_id": user_id_by_key[row[table.key]]}
            for row in loaded_rows[table]
        ]
        assert rows != loaded_rows[table]
        pq.write_table(make_arrow_table(table, rows), f"{folder}/{table.name}.parquet")
    return folder


def test_weekly_run_resumed_after_crash_in_each_step_matches_uninterrupted_run(
    spark, data_dir, monkeypatch, tmp_path
):
    feeds = Feeds(spark, data_dir)
    warehouse = create_trial_warehouse(feeds)
    run = weekly.WeeklyRun(feeds, warehouse)
    for completed_steps in range(1, 5):
        with stopped_at(
            monkeypatch, HadoopStorage, "create_text", after_calls=1
        ), pytest.raises(SimulatedCrash):
            run.run()
        assert len(warehouse.note(weekly.PROGRESS)["finished"]) == completed_steps
    baseline_df = segmentation.weekly_audience_run(spark, data_dir)
    assert values(run.run(), *baseline_df.columns) == values(baseline_df)

    _, expected = run_sql(
        render_sql("build_feature_store"),
        write_reference_stitched_feeds(warehouse, tmp_path),
    )
    assert_same_rows(warehouse.read(features.COMPUTED_FEATURES).collect(), expected)
    store = collect_by_key(warehouse.read("feature_store"))
    results = collect_by_key(baseline_df)
    assert set(store) == set(results) | set(values(feeds.raw(PRIOR_STORE), "user_id"))
    assert all(
        store[user].persona_label == results[user].persona_label for user in results
    )
    assert set(collect_by_key(warehouse.read(segment.PERSONA_CACHE))) >= set(results)
    assert warehouse.read("model_runs").count() == 61
    alert_counts = Counter(values(warehouse.read(weekly.ALERTS)))
    assert "load_size" in {kind for kind, *_ in alert_counts} and set(
        alert_counts.values()
    ) == {1}


def test_weekly_run_with_rejected_model_updates_features_but_not_personas(
    spark, awkward_dir
):
    feeds = Feeds(spark, awkward_dir)
    warehouse = create_trial_warehouse(feeds)
    results = collect_by_key(
        weekly.WeeklyRun(feeds, warehouse, UNREACHABLE_SILHOUETTE_SETTINGS).run()
    )
    store = collect_by_key(warehouse.read("feature_store"))
    assert results and not any(reader.published for reader in results.values())
    assert all(
        store[user].total_pageviews == results[user].total_pageviews for user in results
    )
    for user, prior_row in collect_by_key(feeds.raw(PRIOR_STORE)).items():
        assert all(store[user][name] == prior_row[name] for name in MODEL_COLUMNS)
    assert not warehouse.has(segment.PERSONA_CACHE)
    alert_kinds = set(values(warehouse.read(weekly.ALERTS), "kind"))
    assert alert_kinds >= {"coverage", "feature_drift", "persona_drift"}


@pytest.mark.parametrize(
    ("damage", "finding"),
    [
        (lambda df: df.limit(3), "row_count"),
        (lambda df: df.replace(0, None, "age_score"), "completeness of age_score"),
    ],
)
def test_invalid_feature_build_fails_quality_gate_for_new_tenant(
    spark, awkward_dir, warehouse, monkeypatch, damage, finding
):
    settings = replace(DEFAULTS, as_of=date(2026, 6, 8))
    run = weekly.WeeklyRun(Feeds(spark, awkward_dir), warehouse, settings)
    original_build = features.build_feature_store
    with monkeypatch.context() as patch, pytest.raises(QualityGateError, match=finding):
        patch.setattr(
            features, "build_feature_store", lambda *args: damage(original_build(*args))
        )
        run.run()
    assert warehouse.has("web_events") and not warehouse.has("feature_store")
    assert run.run().first().updated_at == datetime(2026, 6, 8)
