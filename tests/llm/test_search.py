"""Tests for ranked search against brute-force scoring with Python ints. All texts are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from readerbase.llm import queries, search
from readerbase.llm.search import TilingConfig, rank_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, values


def extract_terms(text):
    pattern = rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    return re.findall(pattern, (text or "").encode().lower())


def reference_search(rows, items, k=10):
    term_freqs = [Counter(extract_terms(text)) for _, text in rows]
    n_docs = sum(map(bool, term_freqs))
    total_length = sum(tf.total() for tf in term_freqs)
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    length_norms = [10 + 90 * tf.total() * n_docs // total_length for tf in term_freqs]
    query_terms = defaultdict(set)
    for item_id, text in items:
        query_terms[item_id].update(extract_terms(text))
    for item_id, terms in query_terms.items():
        hits = []
        for (doc_id, _), tf, norm in zip(rows, term_freqs, length_norms):
            score = sum(
                math.floor(
                    1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
                )
                * (10**9 * tf[term] // (1000 * tf[term] + 8 * norm))
                for term in terms & tf.keys()
            )
            if score > 0:
                hits.append((-score, doc_id is None, doc_id))
        for rank, (score, _, doc_id) in enumerate(sorted(hits)[:k], 1):
            yield item_id, rank, doc_id, -score


def make_items_df(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def test_query_matches_reference_on_realistic_documents(spark, data_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
    items = [(row["item_id"], row["text"]) for row in read_rows(data_dir, "benchmark")]
    result = queries.benchmark_search(spark, data_dir)
    assert result.schema.simpleString() == (
        "struct<item_id:bigint,rank:int,doc_id:bigint,score:bigint>"
    )
    assert_same_rows(result.collect(), reference_search(rows, items))


@pytest.mark.parametrize(
    "tiling", [TilingConfig(), TilingConfig(items=2, terms=7, docs=5, block_bytes=4000)]
)
def test_handles_ties_and_edge_cases_regardless_of_tiling(spark, at_scale, tiling):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 250_000),
        *[prose(2, 30)] * 40,
        *map(prose, range(40), range(40)),
    ]
    rows = [
        *enumerate(texts),
        (None, prose(2, 30)),
        *[(None, "Lonely_X")] * 2,
        (9, prose(2, 30)),
    ]
    random.Random(1).shuffle(rows)
    items = [*enumerate([*EDGE_CASE_TEXTS, prose(2, 9), prose(7, 400), "absent"])]
    items += [(50, "lonely"), (50, "LONELY x"), (None, prose(30, 4))]
    docs = add_conflicting_columns(
        documents(spark, rows), "terms", "score", "rank", "item_id"
    )
    items_df = add_conflicting_columns(
        make_items_df(spark, items), "terms", "weight", "doc_id"
    )
    result = rank_documents(docs, items_df, k=3, tiling=tiling)
    assert_same_rows(result.collect(), reference_search(rows, items, k=3))


def test_preserves_id_types(spark):
    docs = spark.createDataFrame(
        [("b", "x y"), ("a", "x y"), ("c", "z")], ["doc_id", "text"]
    )
    items_df = spark.createDataFrame([("q", "x")], ["item_id", "text"])
    result = rank_documents(docs, items_df)
    assert values(result, "item_id", "rank", "doc_id") == [("q", 1, "a"), ("q", 2, "b")]


def test_scores_are_exact_beyond_double_precision():
    terms = np.arange(101)
    weight = 2**30 + 1
    impact = 2**20 + 1
    ones = np.ones_like(terms)
    zeros = np.zeros_like(terms)
    impact_index = search._ImpactIndex(terms, ones, zeros, impact * ones, size=1)
    scores = search._score_tile(
        zeros, terms, weight * ones, 1, impact_index, most_terms=512
    )
    assert (
        scores.tolist() == [[101 * weight * impact]] and 101 * weight * impact > 2**53
    )


def test_empty_inputs_and_texts_without_terms(spark):
    for texts, query_texts in [([], ["x"]), (["x"], []), ([None, "?"], ["x"])]:
        assert (
            rank_documents(
                documents(spark, texts), make_items_df(spark, query_texts)
            ).collect()
            == []
        )
