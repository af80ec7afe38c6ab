"""Tests that every query expressible in plain SQL matches its DuckDB reference."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from readerbase.plans import discover_queries, render_sql
from tests.support import (
    LARGE_TABLE_CONF,
    assert_columns,
    assert_same_rows,
    run_sql,
    session_options,
)

# Maps each streaming query to the reference SQL for its final output table.
STREAM_RESULTS = {
    "stream_ingest_web_events": "distinct_web_events",
    "stream_identity_bridge": "device_owners",
    "stream_session_bounces": "visit_bounces",
    "stream_commerce_features": "commerce_features",
    "stream_subscription_features": "subscription_features",
    "stream_validated_feeds": "stream_validated_feeds",
    "stream_upsell_triggers": "stream_upsell_triggers",
}
# Parsing, model fitting, sampling and approximation. Checked against brute force in their own modules.
QUERIES_WITHOUT_SQL = {
    "ingest_web_export",
    "ingest_affiliate_export",
    "erasure_safe_reload",
    "provision_tenants",
    "export_reader_records",
    "backfill_persona_history",
    "discover_micro_segments",
    "weekly_audience_run",
    "incremental_weekly_run",
    "evaluate_and_deploy_model",
    "segment_audience",
    "select_model",
    "discover_k",
    "cluster_kmeans",
    "cluster_bisecting",
    "cluster_gmm",
    "refine_centroids",
    "sample_exact",
    "sample_quota",
    "allocate_proportional",
    "assign_weighted",
    "approx_persona_reach",
    "approx_feature_percentiles",
}
# Reports that return rows even when the feeds are empty.
FIXED_ROW_QUERIES = {"discover_k", "erasure_safe_reload", "provision_tenants"}

parametrize_queries = pytest.mark.parametrize(
    "name", sorted(set(discover_queries()) - QUERIES_WITHOUT_SQL)
)


def assert_matches_sql(spark, name, folder):
    expected_columns, expected_rows = run_sql(
        render_sql(STREAM_RESULTS.get(name, name)), folder
    )
    result_df = discover_queries()[name](spark, folder)
    assert result_df.columns == expected_columns
    assert_columns(name, result_df)
    assert_same_rows(result_df.collect(), expected_rows)
    return expected_rows


def run_comparisons_concurrently(spark, request, folder):
    """Run the SQL comparison for each selected test that uses the requesting fixture.

    Return the completed futures keyed by query name. One small query leaves most cores idle,
    so batch queries run concurrently. Streaming queries run one at a time.
    """
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = [item.callspec.params["name"] for item in test_items]
    with ThreadPoolExecutor(5) as batch_pool, ThreadPoolExecutor(1) as stream_pool:
        pools = {
            name: stream_pool if name in STREAM_RESULTS else batch_pool
            for name in names
        }
        return {
            name: pools[name].submit(assert_matches_sql, spark, name, folder)
            for name in names
        }


@pytest.fixture(scope="module")
def realistic(spark, request, data_dir):
    return run_comparisons_concurrently(spark, request, data_dir)


@pytest.fixture(scope="module")
def awkward(spark, request, awkward_dir):
    options = LARGE_TABLE_CONF | {"spark.sql.session.timeZone": "America/New_York"}
    with session_options(spark, options):
        return run_comparisons_concurrently(spark, request, awkward_dir)


@pytest.fixture(scope="module")
def empty(spark, request, empty_dir):
    return run_comparisons_concurrently(spark, request, empty_dir)


@parametrize_queries
def test_matches_sql_on_realistic_feeds(realistic, name):
    assert realistic[name].result()


@parametrize_queries
def test_matches_sql_on_edge_case_feeds_with_large_table_plans(awkward, name):
    awkward[name].result()


@parametrize_queries
def test_matches_sql_on_empty_feeds(empty, name):
    empty[name].result()


@pytest.mark.parametrize(
    ("name", "column", "descending"),
    [
        ("persona_distribution", "users", True),
        ("email_tier_summary", "avg_open_rate", True),
        ("activity_histogram", "bucket_order", False),
        ("bounce_histogram", "bounce_bucket", False),
    ],
)
def test_reports_are_sorted(spark, data_dir, name, column, descending):
    actual = [
        row[column] for row in discover_queries()[name](spark, data_dir).collect()
    ]
    assert actual == sorted(actual, reverse=descending)


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL - FIXED_ROW_QUERIES))
def test_queries_without_sql_return_no_rows_for_empty_feeds(spark, empty_dir, name):
    result_df = discover_queries()[name](spark, empty_dir)
    assert_columns(name, result_df)
    assert result_df.collect() == []
