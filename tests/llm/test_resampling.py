"""Tests for importance resampling against a pure-Python reference. All texts are synthetic."""

import math
import re
import zlib
from collections import Counter

from readerbase.llm import queries
from readerbase.llm.resampling import (
    SamplingConfig,
    NgramFeatures,
    fit_log_ratios,
    add_sample_rank,
    resample,
    add_importance_weights,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_rows,
    sha256,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, values

OUTPUT_COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def hash_ngrams(text, features):
    words = tokenize_words(text)
    return [
        zlib.crc32(b" ".join(words[start : start + length])) % features.buckets
        for length in range(1, features.longest + 1)
        for start in range(len(words) - length + 1)
    ]


def reference_resampling(
    rows, target_texts, features=NgramFeatures(), config=SamplingConfig()
):
    doc_buckets = [hash_ngrams(text, features) for _, text in rows]
    source_counts = Counter(bucket for buckets in doc_buckets for bucket in buckets)
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text, features)
    )
    source_total = source_counts.total() + features.buckets
    target_total = target_counts.total() + features.buckets
    log_ratios = [
        math.floor(
            1000
            * math.log(
                (target_counts[bucket] + 1)
                * source_total
                / ((source_counts[bucket] + 1) * target_total)
            )
        )
        for bucket in range(features.buckets)
    ]
    results, eligible = [], []
    for (doc_id, text), buckets in zip(rows, doc_buckets):
        weight = sum(log_ratios[bucket] for bucket in buckets) // max(len(buckets), 1)
        id_hash = int(
            sha256(f"{config.seed}:{'' if doc_id is None else doc_id}")[:8], 16
        )
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        results.append([doc_id, len(buckets), weight, weight + gumbel_noise, None])
        if len(tokenize_words(text)) >= config.min_words:
            eligible.append(results[-1])
    eligible.sort(
        key=lambda result: (-result[3], result[0] is None, result[0], result[1])
    )
    for rank, result in enumerate(eligible[: config.percent * len(eligible) // 100], 1):
        result[4] = rank
    return results


def test_query_matches_reference_on_realistic_documents(spark, data_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
    target_texts = [row["text"] for row in read_rows(data_dir, "benchmark")]
    result = queries.importance_draw(spark, data_dir)
    assert result.dtypes == [(name, "bigint") for name in OUTPUT_COLUMNS]
    assert_same_rows(result.collect(), reference_resampling(rows, target_texts))


def test_handles_edge_cases_ties_and_trigrams(spark, at_scale):
    texts = [*EDGE_CASE_TEXTS, "A_b-C É", prose(1, 19), prose(1, 20), prose(2, 250_000)]
    rows = [
        *enumerate(texts),
        *[(50, prose(3, 30))] * 9,
        (None, prose(4, 30)),
        (None, None),
    ]
    target_texts = [prose(3, 40), None, "", "a b c"]
    features = NgramFeatures(3, 97)
    config = SamplingConfig(60, seed=1)
    docs = add_conflicting_columns(
        documents(spark, rows), "row", "serial", "rank", "weight", "sort_partition"
    )
    result = add_sample_rank(
        add_importance_weights(
            docs, fit_log_ratios(docs, documents(spark, target_texts), features)
        ),
        config,
    )
    assert_same_rows(
        result.select(*OUTPUT_COLUMNS).collect(),
        reference_resampling(rows, target_texts, features, config),
    )
    assert values(result, "`a.b`", "row", "serial") == [("mine",) * 3] * len(rows)


def test_resample_favours_target_distribution_and_preserves_columns(spark):
    target_texts = [
        " ".join(f"term{(n * step) % 23}" for step in range(40)) for n in range(1, 21)
    ]
    docs = add_conflicting_columns(
        documents(spark, target_texts + [prose(n, 40) for n in range(180)]),
        "rank",
        "id",
    )
    sampled_df = resample(
        docs, documents(spark, target_texts * 50), SamplingConfig(percent=10)
    )
    assert sampled_df.columns == docs.columns and sampled_df.count() == 20
    assert sum(text in target_texts for text in values(sampled_df, "text")) >= 17


def test_empty_source_or_target(spark):
    empty_df = documents(spark, [])
    rows = [(n, prose(n, 30)) for n in range(4)]
    assert resample(empty_df, documents(spark, rows)).collect() == []
    docs = documents(spark, rows)
    result = add_sample_rank(
        add_importance_weights(docs, fit_log_ratios(docs, empty_df))
    )
    assert_same_rows(
        result.select(*OUTPUT_COLUMNS).collect(), reference_resampling(rows, [])
    )
