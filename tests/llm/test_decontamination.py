"""Tests for the FM-index and benchmark contamination search, checked against a linear scan."""

import random
import re

import numpy as np
import pytest

from readerbase.llm import decontamination, queries
from readerbase.llm.decontamination import find_contamination, remove_contaminated_spans
from readerbase.llm.fm_index import NO_SYMBOL, FmIndex, suffix_array
from readerbase.sources.scratch import ScratchSpace
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    prose,
    add_conflicting_columns,
)
from tests.support import values


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def reference_contamination(text, items):
    def tokenize_words(value):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (value or "").encode().lower()
        )

    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        ngram_size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(words) if ngram_size else 0):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions),
    )


@pytest.mark.parametrize(
    ("alphabet", "size"), [(2, 300), (3, 0), (4, 511), (5, 64), (300, 400)]
)
def test_fm_index_finds_every_occurrence(alphabet, size):
    rng = random.Random(size)
    text = [rng.randrange(1, alphabet) for _ in range(size)] * 2
    terminated_text = [*text, 0]
    expected_order = sorted(
        range(len(terminated_text)), key=lambda start: terminated_text[start:]
    )
    assert suffix_array(np.array(terminated_text), alphabet).tolist() == expected_order

    phrases = [
        [rng.randrange(1, alphabet) for _ in range(rng.randint(1, 4))]
        for _ in range(40)
    ]
    padded = np.array([phrase + [NO_SYMBOL] * (4 - len(phrase)) for phrase in phrases])
    assert sorted(zip(*FmIndex(np.array(text), alphabet).find(padded))) == [
        (phrase_index, start)
        for phrase_index, phrase in enumerate(phrases)
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 400}])
def test_results_are_independent_of_shard_and_block_size(spark, sizes):
    passage = prose(1, 30).split()
    items = [
        (10, " ".join(passage)),
        (9, " ".join(passage[5:20])),
        (9, "AB, ab"),
        (None, "x"),
    ]
    items += [
        (1, None),
        (2, "?!"),
        (3, "Éé"),
        (4, "never seen"),
        (10, " ".join(passage)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(passage[:9]),
        " ".join(passage[9:18]),
        f"{prose(2, 20_000)} {'-'.join(passage[3:25])}",
        f"{' '.join(passage[:10])} gap {' '.join(passage[20:])}".replace("Tra", "TRA"),
        "éé",
    ]
    docs = add_conflicting_columns(
        documents(spark, [(7, text) for text in texts * 2]), "spans", "item_ids"
    )
    result = find_contamination(docs, benchmark(spark, items), **sizes)
    rows = result.select(
        "text", "n_words", "n_hit", "item_ids", "contaminated"
    ).collect()
    assert len(rows) == 2 * len(texts)
    assert all(row[1:] == reference_contamination(row.text, items) for row in rows)


def test_multi_block_search_indexes_each_shard_once_and_does_not_persist_text(
    spark, monkeypatch, at_scale
):
    build_count = spark.sparkContext.accumulator(0)
    written_columns = []
    original_keep = ScratchSpace.keep

    def spy_fm_index(*args):
        build_count.add(1)
        return FmIndex(*args)

    def spy_keep(scratch, df):
        written_columns.append(df.columns)
        return original_keep(scratch, df)

    items = [(seed, prose(seed, 12)) for seed in range(8)]
    docs = documents(
        spark, [f"é {items[n][1]}, {items[n - 1][1]}!" for n in range(8)], 2
    )
    columns = ("doc_id", "n_hit", "item_ids", "spans")
    expected = values(find_contamination(docs, benchmark(spark, items)), *columns)
    monkeypatch.setattr(decontamination, "FmIndex", spy_fm_index)
    monkeypatch.setattr(ScratchSpace, "keep", spy_keep)
    result = find_contamination(docs, benchmark(spark, items), block_bytes=400)
    assert values(result, *columns) == expected
    assert (
        build_count.value == 2
        and len(written_columns) > 4
        and "text" not in sum(written_columns, [])
    )
    assert find_contamination(
        docs.limit(0), benchmark(spark, items), block_bytes=900
    ).isEmpty()


def test_adjacent_matches_are_removed_as_one_span(spark):
    docs = documents(spark, ["é one two, three four! five one two", None])
    result = find_contamination(
        docs, benchmark(spark, [(1, "one two"), (2, "three four")])
    )
    assert values(remove_contaminated_spans(result), "doc_id", "text", "spans") == [
        (0, "é ! five ", [(3, 22), (29, 36)]),
        (1, "", []),
    ]


def test_handles_empty_inputs(spark):
    result = find_contamination(documents(spark, ["a b", None]), benchmark(spark, []))
    assert values(result, "n_words", "contaminated") == [(0, False), (2, False)]
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )


def test_query_matches_reference_sql(spark, data_dir):
    result = queries.benchmark_contamination(spark, data_dir)
    assert_matches_sql(result, "benchmark_contamination", data_dir)
