"""Tests for merging suffix runs and deduplicating substrings, against brute-force window counts."""

import os
import random
from collections import Counter

import pytest

from readerbase.llm import queries, suffix_runs
from readerbase.llm.documents import join_on_doc_key
from readerbase.llm.suffix_dedup import (
    remove_repeated_substrings,
    find_repeated_passages,
)
from readerbase.llm.suffix_runs import Suffix, merge_runs, read_run, write_run
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_rows,
    sha256,
    add_conflicting_columns,
)
from tests.support import assert_same_rows

OUTPUT_COLUMNS = ("doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256)")


def reference_suffix_dedup(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [hash(t[i : i + length]) for i in range(len(t) - length + 1)] for t in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows):
        removal_mask = bytearray(len(text))
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                removal_mask[start : start + length] = b"\1" * length
        deduped = bytes(
            byte for byte, removed in zip(text, removal_mask) if not removed
        )
        yield doc_id, len(text), len(text) - len(deduped), (b"\0" + removal_mask).count(
            b"\0\1"
        ), sha256(deduped)


def reference_repeated_word_counts(rows, length):
    doc_words = [tuple((text or "").encode().split()) for _, text in rows]
    windows = [
        [words[i : i + length] for i in range(len(words) - length + 1)]
        for words in doc_words
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for doc_windows in windows:
        starts = [
            start for start, window in enumerate(doc_windows) if counts[window] > 1
        ]
        yield len({start + offset for start in starts for offset in range(length)})


def make_random_runs(count):
    rng = random.Random(count)

    def make_suffix(position):
        text = b"shared" * rng.randrange(3) + bytes(
            rng.choices(b"\0a", k=rng.randrange(9))
        )
        return Suffix(text, rng.randbytes(3), -1, 2**62, position)

    return [
        [make_suffix(position) for position in range(rng.randrange(30))]
        for _ in range(count)
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7, 16, 21])
def test_merge_runs_yields_sorted_suffixes_with_lcp_lengths(count):
    runs = make_random_runs(count)
    merged = [*merge_runs([read_run(write_run(run)) for run in runs])]
    texts = [suffix.text for _, suffix in merged]
    assert texts == sorted(texts)
    assert sorted(suffix for _, suffix in merged) == sorted(sum(runs, []))
    expected_lcps = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *texts], texts)
    ]
    assert [lcp for lcp, _ in merged] == expected_lcps


def test_merge_runs_does_not_recompare_known_prefixes(monkeypatch):
    runs = [[*read_run(write_run(run))] for run in make_random_runs(21)]
    matched_lengths = []
    original_common_prefix = suffix_runs.common_prefix

    def common_prefix_spy(a, b, known_length):
        matched_lengths.append(
            original_common_prefix(a, b, known_length) - known_length
        )
        return known_length + matched_lengths[-1]

    monkeypatch.setattr(suffix_runs, "common_prefix", common_prefix_spy)
    merged_lcp_total = sum(lcp for lcp, _ in merge_runs([*map(iter, runs)]))
    assert sum(matched_lengths) == merged_lcp_total - sum(
        lcp for run in runs for lcp, _ in run
    )


@pytest.mark.parametrize(
    ("length", "crowd"), [(1, 99), (13, 9999), (40, 9999), (40, 3)]
)
def test_dedup_matches_reference_with_many_partial_matches(spark, length, crowd):
    rng = random.Random(length)
    source_text = "".join(rng.choices("abé", k=400))

    def concat_random_slices():
        starts = (rng.randrange(400) for _ in range(rng.randrange(5)))
        return "".join(
            source_text[start : start + rng.randrange(length + 9)] for start in starts
        )

    rows = list(enumerate(concat_random_slices() for _ in range(150)))
    result = remove_repeated_substrings(
        documents(spark, rows, partitions=5), length, crowd
    )
    assert_same_rows(
        result.selectExpr(*OUTPUT_COLUMNS).collect(),
        reference_suffix_dedup(rows, length),
    )


def test_dedup_handles_boundaries_and_edge_cases(spark, at_scale):
    letters = "".join(random.Random(1).choices("abcdefgh", k=2000))
    at_threshold = letters[:400]
    too_short = letters[400:799]
    cross_doc = letters[800:1300]
    within_doc = letters[1300:]
    texts = [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"1{too_short}2",
        f"3{too_short}4",
        f"{within_doc}-{within_doc}",
    ]
    texts += [
        cross_doc[:250],
        cross_doc[250:],
        cross_doc,
        prose(1, 40_000),
        prose(1, 20_000),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts),
        (0, prose(2, 90)),
        (None, prose(3, 90)),
        *[(None, prose(4, 90))] * 2,
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), "id", "spans", "kept", "cores"
    )
    result = remove_repeated_substrings(docs)
    assert_same_rows(
        result.selectExpr(*OUTPUT_COLUMNS).collect(), reference_suffix_dedup(rows, 400)
    )


def test_passages_are_measured_in_words_regardless_of_ids_and_whitespace(
    spark, at_scale
):
    words = random.Random(2).choices("abcdefgh", k=101)
    long_enough = " ".join(words[:51])
    too_short = " ".join(words[51:])
    texts = [
        f"1 {long_enough} 2",
        long_enough.replace(" ", "\n "),
        f"1 {too_short}",
        too_short,
    ]
    rows = [
        (f"a-{n}", text)
        for n, text in enumerate([*texts, *EDGE_CASE_TEXTS, prose(1, 30_000)])
    ]
    rows += [(None, prose(4, 90))] * 2
    docs = add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id string, text string"), "passages", "id"
    )
    result = join_on_doc_key(docs, find_repeated_passages(docs)).fillna(
        0, "n_passage_words"
    )
    expected = zip(
        (doc_id for doc_id, _ in rows), reference_repeated_word_counts(rows, 51)
    )
    assert_same_rows(result.select("doc_id", "n_passage_words").collect(), expected)
    assert result.filter("doc_id = 'a-0'").first().passages == [(1, 52)]


def test_empty_input(spark):
    assert find_repeated_passages(documents(spark, [])).collect() == []
    assert remove_repeated_substrings(documents(spark, [])).collect() == []


def test_query_matches_reference_on_realistic_documents(spark, data_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
    reference_results = zip(
        reference_suffix_dedup(rows, 400), reference_repeated_word_counts(rows, 51)
    )
    expected = [(*dedup_row, word_count) for dedup_row, word_count in reference_results]
    assert_same_rows(queries.repeated_substrings(spark, data_dir).collect(), expected)
