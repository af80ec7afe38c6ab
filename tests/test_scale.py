"""Tests for query plans and operators on large tables and skewed keys."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from readerbase.operators.components import connected_components, identity_components
from readerbase.operators.joins import lookup_join
from readerbase.operators.ranking import rank_rows
from readerbase.plans import features, reports, scoring
from readerbase.sources.schemas import WEB_EVENTS
from tests.support import make_df, collect_by_key, session_options, values


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def largest_partition_share(df):
    sizes = values(df.groupBy(spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_join_spreads_hot_key_across_partitions(spark, at_scale, hot_key):
    facts_df = spark.range(400_000).selectExpr(
        "id", f"if(id % 2 = 0, {hot_key}, id % 5000) AS user"
    )
    lookup_df = spark.range(4_000).selectExpr("id AS user", "id * 2 AS doubled")
    joined_df = lookup_join(facts_df, lookup_df, "user", spread_by="id")
    baseline_df = facts_df.join(lookup_df, "user", "left")
    assert (
        largest_partition_share(baseline_df)
        > 0.5
        > 0.2
        > largest_partition_share(joined_df)
    )
    assert joined_df.count() == 400_000 and joined_df.exceptAll(baseline_df).isEmpty()


def test_lookup_join_spreads_duplicate_rows_across_partitions(spark, at_scale):
    df = spark.range(0, 400_000, 1, 64)
    duplicates_df = df.selectExpr("int(id < 0) AS id", "bigint(id < 0) AS user")
    joined_df = lookup_join(
        duplicates_df,
        spark.range(10).selectExpr("id AS user", "1 AS one"),
        "user",
        "id",
    )
    assert largest_partition_share(joined_df) < 0.3
    assert joined_df.selectExpr("count(*)", "sum(one)").first() == (400_000, 400_000)


def test_lookup_join_broadcasts_small_table_without_shuffling(spark):
    facts_df = spark.range(10**9).toDF("user")
    lookup_df = spark.range(10).selectExpr("id AS user", "1 AS x")
    plan = get_physical_plan(lookup_join(facts_df, lookup_df, "user", "user"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_ranks_are_exact_and_partitions_balanced_when_most_rows_tie(spark, at_scale):
    df = spark.range(0, 20_000, 1, 5).selectExpr(
        "id", "if(id % 3 > 0, 5, id % 11) AS score"
    )
    ranked_df, counts = rank_rows(df, [desc("score"), "id"], count_by="score = 5")
    sorted_rows = sorted(ranked_df.collect(), key=lambda row: (-row.score, row.id))
    assert [row["rank"] for row in sorted_rows] == list(range(1, 20_001))
    assert counts == Counter(row.score == 5 for row in sorted_rows)
    assert largest_partition_share(ranked_df) < 0.25


def test_connected_components_contracts_chain_and_star_graphs_over_multiple_levels(
    spark, at_scale
):
    chain_nodes = random.Random(1).sample(range(400), 400)
    edges = [(f"c{a}", f"c{b}") for a, b in zip(chain_nodes, chain_nodes[1:])]
    edges += [(f"s{leaf}", "s") for leaf in range(300)] + [("p1", "p2"), ("p2", "p1")]
    with session_options(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        components_df = connected_components(
            spark.createDataFrame(edges, "a string, b string")
        )
    labels = collect_by_key(components_df, "node")
    component_sizes = Counter((node[0], row.label) for node, row in labels.items())
    assert sorted(component_sizes.values()) == [2, 301, 400]
    assert len({label for _, label in component_sizes}) == 3


def test_identity_components_distinguishes_users_and_devices_with_same_id(spark):
    pairs = [
        ("b", "x"),
        ("a", "x"),
        ("a", "y"),
        ("c", "y"),
        ("c", "y"),
        ("x", "b"),
        (None, "b"),
    ]
    events_df = make_df(
        spark, WEB_EVENTS, [{"user_id": u, "user_pseudo_id": d} for u, d in pairs]
    )
    assert values(identity_components(events_df)) == [
        ("a", "a", 3, 2),
        ("b", "a", 3, 2),
        ("c", "a", 3, 2),
        ("x", "x", 1, 1),
    ]


def test_feature_build_scans_feeds_once_and_joins_without_shuffles(
    spark, data_dir, at_scale
):
    plan = get_physical_plan(features.build_feature_store(spark, data_dir))
    assert plan.count("FileScan") == 7
    assert not any(
        token in plan for token in ("Python", "Cartesian", "NestedLoop", "page_path")
    )
    # Every shuffle is part of an aggregation, so only partially aggregated rows are shuffled.
    lines = plan.splitlines()
    exchange_inputs = [
        lines[i + 1] for i, line in enumerate(lines) if "Exchange" in line
    ]
    assert exchange_inputs and all("Aggregate" in line for line in exchange_inputs)


@pytest.mark.parametrize(
    "query",
    [
        scoring.centroid_distances,
        scoring.soft_persona_scores,
        scoring.propensity_scores,
    ],
)
def test_scoring_computes_distances_once_without_shuffling(spark, data_dir, query):
    plan = get_physical_plan(query(spark, data_dir))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    ("query", "keys"),
    [
        (reports.web_traffic_breakdown, "dimension, dimension_value"),
        (reports.push_platform_summary, "platform"),
    ],
)
def test_report_total_reuses_final_exchange(spark, data_dir, query, keys):
    report_df = query(spark, data_dir)
    report_df.collect()
    plan = re.sub(r"#\d+", "", get_physical_plan(report_df))
    assert re.search(rf"ReusedExchange .* hashpartitioning\({keys}, \d+\)", plan)
    assert "Window" not in plan


def test_top_n_query_pushes_down_filter_and_avoids_global_sort(spark, data_dir):
    plan = get_physical_plan(reports.top_loyalists(spark, data_dir))
    assert "TakeOrderedAndProject" in plan and "EqualTo(persona_label,loyalist)" in plan
    assert "Exchange" not in plan
