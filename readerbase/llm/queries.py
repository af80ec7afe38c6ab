"""Predefined corpus queries. Each takes a SparkSession and a directory of Parquet tables.

Each query runs one operator with its default parameters over a full table. Long outputs are
reported as SHA-256 digests so that two runs are easy to compare.
"""

from __future__ import annotations

from collections.abc import Sequence
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from readerbase.llm import (
    chunk_dedup,
    credentials,
    decontamination,
    jaccard,
    language,
    lexicon,
    pii,
    quality,
    resampling,
    search,
    suffix_dedup,
    tokenizer,
    urls,
)
from readerbase.llm.documents import join_on_doc_key
from readerbase.llm.pii_patterns import PATTERN_KINDS
from readerbase.operators.frames import project
from readerbase.sources.files import HadoopStorage


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_insults(spark: SparkSession, data_dir: str) -> frozenset[str]:
    """Return the built-in insults plus those learned from the ``labels`` table, if it exists."""
    if not HadoopStorage(spark, data_dir).exists(f"{data_dir}/labels.parquet"):
        return quality.INSULTS
    labels_df = read_table(spark, data_dir, "labels")
    return quality.INSULTS | lexicon.learn_insults(
        _read_texts(spark, data_dir), labels_df
    )


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference SQL that tests use to check a query's leading columns."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return project(
        tokenizer.round_trip(_read_texts(spark, data_dir), tokenizer.PieceModel.load()),
        "doc_id",
        n_tokens="CAST(size(ids) AS bigint)",
        ids_sha256="sha2(array_join(CAST(ids AS array<string>), ','), 256)",
        decoded_sha256="sha2(decoded, 256)",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at Jaccard similarity 0.8 on five-word shingles."""
    components_df = jaccard.jaccard_join(_read_texts(spark, data_dir))
    return components_df.select("doc_id", "n_shingles", "component_id")


def near_duplicate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate components with each document's exact count of similar documents."""
    components_df = jaccard.jaccard_join(_read_texts(spark, data_dir), count_links=True)
    return components_df.select("doc_id", "n_shingles", "component_id", "n_links")


def repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize per-document removals when only the first copy of each repeated passage is kept."""
    return _summarize_removals(
        chunk_dedup.remove_repeated_chunks(_read_texts(spark, data_dir))
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize per-document removals when all copies of repeated 400-byte substrings are dropped.

    A repeated passage of over 50 words can be shorter than 400 bytes, so the words in such passages
    are also counted.
    """
    docs = _read_texts(spark, data_dir)
    summary_df = _summarize_removals(
        suffix_dedup.remove_repeated_substrings(docs), "text"
    )
    joined_df = join_on_doc_key(
        summary_df, suffix_dedup.find_repeated_passages(docs).drop("passages")
    )
    return joined_df.drop("text").fillna(0, "n_passage_words")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark 10-grams, and report the matched items."""
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return project(
        decontamination.find_contamination(_read_texts(spark, data_dir), benchmark_df),
        "doc_id",
        "n_words",
        "n_hit",
        n_items="CAST(size(item_ids) AS bigint)",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
        contaminated="contaminated",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII pattern matches (counts, digest) and all spans as kind:start:end."""
    docs = _read_texts(spark, data_dir)
    pii_df = pii.find_pii(docs, pii.fit_tagger_without_labels(docs))
    return project(
        pii_df, "doc_id", **_span_summary_exprs(PATTERN_KINDS, "s.by_pattern")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether the default rules allow each page's URL, and which rule matched."""
    classified_df = urls.classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url")
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "pattern", "n_rules_run"
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language using a text model fitted on all labelled documents."""
    model = language.fit_text_model(read_table(spark, data_dir, "documents"))
    return language.identify_languages(read_table(spark, data_dir, "pages"), model)


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failure bits and results for the base and current policies."""
    return project(
        quality.apply_policy(_load_quality_metrics(spark, data_dir)),
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"NOT ({quality.BASE_POLICY.passes}) AS base_failed",
        "kept",
        "failure_bits",
        "policy",
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each policy version and rule, report how much data dropping the rule would recover."""
    return quality.compute_ablations(_load_quality_metrics(spark, data_dir))


def importance_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against the benchmark and its rank in a 25% sample."""
    docs = _read_texts(spark, data_dir)
    log_ratios = resampling.fit_log_ratios(
        docs, read_table(spark, data_dir, "benchmark")
    )
    ranked_df = resampling.add_sample_rank(
        resampling.add_importance_weights(docs, log_ratios).drop("text")
    )
    return ranked_df.select("doc_id", "n_features", "weight", "score", "rank")


def secrets_by_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets, with counts of live, shared, example and placeholder ones.

    The table has no repository column, so ``doc_id`` is used as the repository and ``source`` as
    the owner.
    """
    docs = read_table(spark, data_dir, "documents")
    secrets_df = credentials.find_secrets(docs, owner="source", repository="doc_id")
    kinds = [pattern.kind for pattern in credentials.SECRET_PATTERNS if pattern.base]
    status_count_exprs = {
        f"n_{status}": _count_spans(f"s.standing = '{status}'")
        for status in ("live", "shared", "example", "placeholder")
    }
    return project(
        secrets_df,
        "doc_id",
        **_span_summary_exprs(kinds, "s.is_base"),
        **status_count_exprs,
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    return search.rank_documents(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def _span_summary_exprs(kinds: Sequence[str], base_predicate: str) -> dict[str, str]:
    """Build expressions for base span counts by kind, their digest, and all ``spans`` as a string."""
    format_spans = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    return {
        **{
            f"n_{kind}": _count_spans(f"{base_predicate} AND s.kind = '{kind}'")
            for kind in kinds
        },
        "base_sha256": f"sha2({format_spans(f'filter(spans, s -> {base_predicate})')}, 256)",
        "spans": format_spans("spans"),
    }


def _count_spans(condition: str) -> str:
    return f"CAST(size(filter(spans, s -> {condition})) AS bigint)"


def _load_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.compute_quality_metrics(
        _read_texts(spark, data_dir), load_insults(spark, data_dir)
    )


def _summarize_removals(deduplicated_df: DataFrame, *extra_columns: str) -> DataFrame:
    digest_expr = "sha2(kept, 256) AS kept_sha256"
    return project(
        deduplicated_df,
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        digest_expr,
        *extra_columns,
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
