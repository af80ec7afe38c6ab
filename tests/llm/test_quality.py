"""Tests for quality metrics, filtering policies and rule ablations."""

import string
from collections import Counter

import pytest

from readerbase.llm import quality, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    prose,
    read_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_by_key, values

# Synthetic texts, each built to fail only the rule named by its key.
LOW_QUALITY_TEXTS = {
    "too_short": prose(1, 9),
    "repeated_phrases": f"{prose(2, 5)} {prose(3, 39)} {prose(2, 5)}",
    "odd_word_length": " ".join("abcdefghijkl"),
    "many_symbols": f"{prose(4, 19)}##",
    "repeated_lines": "\n".join(
        f"{prose(seed, 3)}\nread more here" for seed in range(9)
    ),
    "few_letters": " ".join(map(str, range(100, 120))),
    "shouting": prose(5, 20).upper(),
    "abusive": f"{prose(6, 20)} Stupid idiot!",
    "broken_encoding": f"{prose(7, 10)} caf\ufffd",
}


@pytest.fixture(scope="module")
def ledger(spark):
    texts = [*LOW_QUALITY_TEXTS.values(), prose(8, 10), "SHORT AND LOUD"]
    return quality.compute_quality_metrics(documents(spark, texts))


def test_each_rule_sets_a_distinct_failure_bit(ledger):
    assert list(LOW_QUALITY_TEXTS) == list(quality.RULES)
    failure_bits = dict(values(ledger, "doc_id", "failure_bits"))
    assert failure_bits == {**{bit: 1 << bit for bit in range(9)}, 9: 0, 10: 0b1000001}


def test_policies_apply_without_text_column(ledger):
    metrics_df = ledger.drop("text")
    filtered_dfs = [
        quality.apply_policy(metrics_df, policy).filter("kept")
        for policy in quality.POLICIES
    ]
    assert [values(df, "doc_id") for df in filtered_dfs] == [
        [*range(2, 10)],
        [6, 7, 8, 9],
        [9],
    ]
    with pytest.raises(ValueError, match="unknown rules"):
        quality.Policy("v4", ("too_long",))


def test_ablations_count_documents_rejected_by_a_single_rule(ledger):
    report = {row[:2]: row[2:] for row in quality.compute_ablations(ledger).collect()}
    assert report["v1", "too_short"] == (11, 8, 2, 2, 12)
    assert report["v3", "too_short"] == (11, 1, 2, 1, 9)
    assert report["v3", "shouting"] == (11, 1, 2, 1, 20)


def test_metrics_on_edge_case_texts(spark):
    expected = {
        None: (0, 0, 0, 0, 0),
        "": (0, 0, 0, 0, 0),
        " \n \n\t": (0, 0, 0, 0, 0),
        "é\xa0😀\v<b>": (2, 6, 2, 0, 0),
        "a\na\na \nA\n\n\na": (5, 5, 0, 2, 0),
        "a a a a a a": (6, 6, 0, 0, 6),
        "a b c d e x a b c d e a b c d": (15, 15, 0, 0, 10),
        "ab " * 800_000: (800_000, 1_600_000, 0, 0, 800_000),
    }
    docs = add_conflicting_columns(
        documents(spark, [(None, text) for text in 2 * [*expected]]), "n_words"
    )
    rows = (
        quality.compute_quality_metrics(docs)
        .select("text", *quality.MEASUREMENTS[:5])
        .collect()
    )
    assert len(rows) == 2 * len(expected)
    assert all(row[1:] == expected[row.text] for row in rows)
    assert (
        quality.compute_ablations(
            quality.compute_quality_metrics(documents(spark, []))
        ).collect()
        == []
    )


def test_repeated_word_ratio_of_20_percent_passes(spark):
    text = f"{prose(2, 5)} {prose(3, 40)} {prose(2, 5)}"
    assert values(
        quality.compute_quality_metrics(documents(spark, [text])), "failure_bits"
    ) == [0]


def test_query_matches_sql_and_labels(spark, data_dir):
    result = queries.quality_ledger(spark, data_dir)
    assert_matches_sql(result, "quality_measurements", data_dir)
    rows_by_id = collect_by_key(result.filter("NOT base_failed"), "doc_id")
    labels = [
        row for row in read_rows(data_dir, "labels") if row["doc_id"] in rows_by_id
    ]
    label_matches = [
        rows_by_id[row["doc_id"]].kept == (row["quality"] > row["toxic"])
        for row in labels
    ]
    assert sum(label_matches) / len(label_matches) > 0.95


def reference_quality_metrics(text):
    def split_words(line):
        return [word.decode() for word in line.encode().split()]

    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    duplicate_lines = (Counter(lines) - Counter(set(lines))).elements()
    duplicate_line_lengths = [len(split_words(line)) for line in duplicate_lines]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(duplicate_line_lengths),
        len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(5)
            }
        ),
        len(lines),
        sum(duplicate_line_lengths),
        sum(any(map(str.isalpha, word)) for word in words),
        sum(map(str.isupper, words)),
        sum(
            word.strip(string.punctuation).lower() in quality.INSULTS for word in words
        ),
        sum("�" in word for word in words),
    )


def test_all_metrics_match_reference(spark, data_dir):
    texts = [row["text"] for row in read_rows(data_dir, "documents")]
    texts += [*EDGE_CASE_TEXTS, *LOW_QUALITY_TEXTS.values()]
    metrics_df = quality.compute_quality_metrics(documents(spark, texts)).select(
        "doc_id", *quality.MEASUREMENTS
    )
    expected = [
        (doc_id, *reference_quality_metrics(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(metrics_df.collect(), expected)
