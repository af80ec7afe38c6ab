"""Tests that compare micro-segment mining with a brute-force closed itemset reference."""

import math
from collections import Counter

import pytest

from readerbase.operators.micro_segments import mine_closed_segments
from readerbase.plans.campaigns import discover_micro_segments
from readerbase.sources.schemas import USER_ACCOUNTS
from readerbase.sources.store_schema import PRIOR_STORE
from tests.support import assert_columns, assert_same_rows, read_feed


def get_reader_traits(reader):
    traits = {f"persona={reader['persona_label']}"}
    for name, value in reader.items():
        if name in ("age_score", "income_score") and (value or 0) > 0:
            traits.add(f"{name.removesuffix('_score')}={value}")
        elif name.startswith(("has_", "nl_", "ratio_")) and (value or 0) > 0.5:
            traits.add(name)
    return frozenset(traits)


def reference_closed_itemsets(baskets, min_count):
    """Yield frequent closed itemsets of two or more traits, found by intersecting the baskets."""
    basket_counts, closed_itemsets = Counter(baskets), set()
    for profile in basket_counts:
        closed_itemsets |= {profile, *(profile & other for other in closed_itemsets)}
    trait_counts = Counter(trait for basket in baskets for trait in basket)
    for traits in closed_itemsets:
        reader_count = sum(
            count for profile, count in basket_counts.items() if traits <= profile
        )
        if len(traits) > 1 and reader_count >= min_count:
            support = reader_count / len(baskets)
            lift = support / math.prod(
                trait_counts[trait] / len(baskets) for trait in traits
            )
            yield "|".join(sorted(traits)), len(traits), reader_count, support, lift


@pytest.mark.parametrize("folder_fixture", ["data_dir", "awkward_dir"])
def test_query_finds_all_frequent_closed_itemsets(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    account_ids = {account["user_id"] for account in read_feed(folder, USER_ACCOUNTS)}
    labelled = [
        row
        for row in read_feed(folder, PRIOR_STORE)
        if row["persona_label"] is not None
    ]
    baskets = [
        get_reader_traits(reader)
        for reader in labelled
        if reader["user_id"] in account_ids
    ]
    result_df = discover_micro_segments(spark, folder)
    assert_columns("discover_micro_segments", result_df)
    assert_same_rows(
        result_df.collect(), reference_closed_itemsets(baskets, len(baskets) / 200)
    )


def test_wide_itemset_yields_one_row_and_min_share_is_inclusive(spark, at_scale):
    wide_itemset = {f"trait{i}" for i in range(60)}
    groups = [
        (wide_itemset | {"all"}, 96),
        ({"all", "x", "y"}, 3),
        ({"all", "x", "z"}, 1),
    ]
    baskets = [frozenset(traits) for traits, count in groups for _ in range(count)]
    readers_df = spark.createDataFrame(
        [(sorted(basket),) for basket in baskets], ["traits"]
    )
    segments = mine_closed_segments(readers_df, min_share=0.03).collect()
    assert sorted(row.readers for row in segments) == [3, 4, 96]
    assert_same_rows(segments, reference_closed_itemsets(baskets, 3))
