"""Tests for the Jaccard similarity join and posting list merging, checked against brute force."""

import random
from collections import Counter

import pytest

from readerbase.llm import jaccard, queries
from readerbase.llm.divide_skip import divide_skip, merge_skip
from readerbase.llm.jaccard import (
    SimilarityConfig,
    jaccard_join,
    keep_one_per_component,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    read_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, values

OUTPUT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def reference_jaccard_components(rows, width=5, percent=80):
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        count = max(len(words) - width + 1, min(len(words), 1))
        shingle_sets.append(
            {b" ".join(words[start : start + width]) for start in range(count)}
        )
    components = [{index} for index in range(len(rows))]
    link_counts = Counter()
    for a, left in enumerate(shingle_sets):
        for b, right in enumerate(shingle_sets[:a]):
            if 100 * min(len(left), len(right)) < percent * max(
                len(left), len(right), 1
            ):
                continue
            overlap = len(left & right)
            if 100 * overlap >= percent * (len(left) + len(right) - overlap):
                link_counts.update((a, b))
                for member in (merged := components[a] | components[b]):
                    components[member] = merged
    component_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return [
        (row[0], len(shingle_sets[i]), component_ids[i], link_counts[i])
        for i, row in enumerate(rows)
    ]


@pytest.mark.parametrize("search", [merge_skip, divide_skip])
def test_posting_list_merge_matches_brute_force_count(search):
    rng = random.Random(1)
    for _ in range(500):
        lengths = sorted(rng.choices((1, 3, 10, 38), k=rng.randrange(9)), reverse=True)
        posting_lists = [
            (sorted(rng.sample(range(40), n)), rng.choice((1, 1, 2, 7)))
            for n in lengths
        ]
        threshold, id_range = rng.randint(1, 12), range(
            rng.randrange(10), rng.randrange(20, 41)
        )
        totals = [
            (n, sum(weight for postings, weight in posting_lists if n in postings))
            for n in id_range
        ]
        assert [*search(posting_lists, threshold, id_range)] == [
            t for t in totals if t[1] >= threshold
        ]


def test_handles_transitive_chains_threshold_boundaries_and_edge_case_rows(
    spark, at_scale
):
    words = prose(1, 400).split()
    chain = [" ".join(words[start : start + 104]) for start in range(200, 0, -10)]
    # Of 100 shingles, the first 80 exactly meet the threshold and the last 79 fall just below it.
    base_words = prose(2, 104).split()
    boundary = [
        " ".join(part) for part in (base_words, base_words[:84], base_words[21:])
    ]
    short_texts = ["one two", "ONE\ttwo ", "one two three", "a b c d e", "É", "é"]
    long_texts = [prose(3, 30_000), replace_random_words(prose(3, 30_000), 1, 300)]
    rows = list(
        enumerate(
            [
                *chain,
                *boundary,
                *short_texts,
                *long_texts,
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    rows += [
        (None, chain[3]),
        (None, "alone"),
        (None, None),
        (0, "same id"),
        (90, ""),
    ] * 2
    docs = add_conflicting_columns(
        documents(spark, rows), "id", "text_hash", "leader", "n_links"
    )
    joined = jaccard_join(docs, count_links=True)
    assert_same_rows(
        joined.select(*OUTPUT_COLUMNS).collect(), reference_jaccard_components(rows)
    )
    assert set(values(joined, "`a.b`", "id", "text_hash", "leader")) == {("mine",) * 4}


@pytest.mark.parametrize(("width", "percent", "block"), [(5, 80, 60), (2, 55, 1000)])
def test_handles_large_near_duplicate_cluster_and_shared_boilerplate(
    spark, width, percent, block
):
    base, footer = prose(1, 150), prose(2, 40)
    near_duplicates = [
        replace_random_words(base, seed, seed % (5 if width == 5 else 25))
        for seed in range(250)
    ]
    boilerplate_texts = [f"{prose(seed, seed % 15)} {footer}" for seed in range(120)]
    rows = list(enumerate(near_duplicates + boilerplate_texts))
    joined = jaccard_join(
        documents(spark, rows), SimilarityConfig(width, percent / 100), True, block
    )
    assert_same_rows(
        joined.select(*OUTPUT_COLUMNS).collect(),
        reference_jaccard_components(rows, width, percent),
    )


def test_large_cluster_components_need_far_fewer_tiles_than_all_pairs(
    spark, monkeypatch
):
    base = prose(1, 150)
    texts = [
        replace_random_words(base, seed, 1 if seed % 20 else 2 + seed % 3)
        for seed in range(600)
    ]
    # Each of the two extra documents links to only one weakly connected member of the cluster.
    rows = list(
        enumerate(
            [
                *texts,
                replace_random_words(texts[20], 1, 3),
                replace_random_words(texts[40], 2, 3),
            ]
        )
    )
    tile_assignment_counts = []
    original_search = jaccard._search

    def spy_search(*args):
        tile_assignment_counts.append(
            args[-1].selectExpr("sum(size(tiles))").first()[0]
        )
        return original_search(*args)

    monkeypatch.setattr(jaccard, "_search", spy_search)
    joined = jaccard_join(documents(spark, rows), block_classes=30)
    assert_same_rows(
        joined.select(*OUTPUT_COLUMNS[:3]).collect(),
        [row[:3] for row in reference_jaccard_components(rows)],
    )
    assert (
        len(tile_assignment_counts) == 2
        and sum(tile_assignment_counts) < len(rows) ** 2 / 30
    )


def test_keeps_one_row_per_component(spark):
    text = prose(1, 200)
    rows = [
        (5, text),
        (3, replace_random_words(text, 1, 1)),
        (3, replace_random_words(text, 1, 1)),
        (None, text),
    ]
    docs = add_conflicting_columns(
        documents(spark, [*rows, (7, None), (8, None), (9, "other")]), "id"
    )
    deduped = keep_one_per_component(docs)
    assert deduped.columns == docs.columns and values(deduped, "doc_id") == [3, 7, 8, 9]


def test_handles_empty_input(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


def test_query_matches_reference_on_sample_data(spark, data_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
    result = queries.near_duplicate_links(spark, data_dir)
    assert_same_rows(result.collect(), reference_jaccard_components(rows))
