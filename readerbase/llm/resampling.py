"""Sample documents that resemble a target corpus using importance resampling (Xie et al., 2023).

Texts are represented as bags of hashed word n-grams. The first pass counts hash buckets in both
corpora and computes each bucket's log frequency ratio, scaled by 1000. The second pass weights each
document by its log ratios. Adding Gumbel noise and taking the top scores samples without replacement.

Features are extracted with Arrow kernels. Words are dictionary-encoded, each n-gram is a bit-packed
pair of dictionary indices, and only the distinct pairs in a slice are hashed. No text is shuffled.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    expr,
    monotonically_increasing_id,
    struct,
)

from readerbase.llm.arrays import lengths_to_offsets
from readerbase.llm.documents import DOC_KEY, pick
from readerbase.llm.exchange import Batches, settle
from readerbase.llm.texts import add_computed_columns, slice_batches
from readerbase.operators.frames import aggregate, assign, project
from readerbase.operators.ranking import rank_rows

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class NgramFeatures(NamedTuple):
    """N-grams of up to ``longest`` words, joined by spaces and hashed with CRC-32 into ``buckets``."""

    longest: int = 2
    buckets: int = 10_000


class LogRatioModel(NamedTuple):
    """The scaled target-to-source log frequency ratio for each hash bucket of ``features``."""

    features: NgramFeatures
    values: np.ndarray


class SamplingConfig(NamedTuple):
    """Sample ``percent`` of the documents with at least ``min_words`` words, rounding down."""

    percent: int = 25
    min_words: int = 20
    seed: int = 7


class _Ngrams(NamedTuple):
    """Dictionary-encoded n-grams of one length. ``buckets`` has one entry per distinct n-gram and
    ``indices`` maps each occurrence to its entry. Occurrences in text ``i`` start at ``offsets[i]``.
    """

    buckets: np.ndarray
    indices: np.ndarray
    offsets: np.ndarray


def resample(
    docs: DataFrame,
    target: DataFrame,
    config: SamplingConfig = SamplingConfig(),
    features: NgramFeatures = NgramFeatures(),
) -> DataFrame:
    """Return the sampled ``docs`` with their original columns, deduplicated by id and text."""
    keyed = project(docs, "doc_id", "text", **DOC_KEY)
    weighted = add_importance_weights(
        keyed, fit_log_ratios(docs, target, features)
    ).drop("text")
    return pick(docs, add_sample_rank(weighted, config).filter("rank IS NOT NULL"))


def fit_log_ratios(
    docs: DataFrame, target: DataFrame, features: NgramFeatures = NgramFeatures()
) -> LogRatioModel:
    """Fit per-bucket log frequency ratios of ``target`` to ``docs`` with add-one smoothing.

    Duplicate rows are each counted. Null texts and empty tables contribute no features.
    """
    source_counts, target_counts = (
        _count_buckets(df, features) + 1.0 for df in (docs, target)
    )
    ratios = (target_counts * source_counts.sum()) / (
        source_counts * target_counts.sum()
    )
    return LogRatioModel(
        features, np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios])
    )


def add_importance_weights(docs: DataFrame, gains: LogRatioModel) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight``, the features' mean log ratio rounded down.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. A
    text that is null or has no words gets a weight of 0.
    """
    ddl = "n_words bigint, n_features bigint, weight bigint"
    return add_computed_columns(docs, partial(_compute_weights, gains), ddl, "text")


def add_sample_rank(
    weighted: DataFrame, config: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Add each row's ``score`` and its 1-based ``rank`` in the sample, or a null rank if not sampled.

    The noise is derived from a hash of the seed and ``doc_id``, so results are deterministic. Ties
    are broken by id (nulls last), then by feature count, and duplicate rows get consecutive ranks. A
    null id is hashed as an empty string. All input columns are shuffled by a range-partitioned sort,
    so drop the text first.
    """
    digest_expr = f"sha2(concat('{config.seed:d}:', coalesce(string(doc_id), '')), 256)"
    uniform_expr = f"(bigint(conv(left({digest_expr}, 8), 16, 10)) + 0.5D) / {2**32}"
    scored = assign(weighted, score=f"weight + floor(-1000 * ln(-ln({uniform_expr})))")
    # A unique tiebreaker lets the sort split duplicate rows across partitions, avoiding skew.
    row_id = monotonically_increasing_id().alias("serial")
    rows = settle(scored.select(struct("*").alias("row"), row_id))

    is_eligible = f"row.n_words >= {config.min_words:d}"
    sort_keys = [
        desc("row.score"),
        asc_nulls_last("row.doc_id"),
        "row.n_features",
        "serial",
    ]
    ranked, counts = rank_rows(rows.filter(is_eligible), sort_keys)
    sample_size = config.percent * counts.total() // 100
    all_rows = ranked.unionByName(
        rows.filter(f"NOT {is_eligible}"), allowMissingColumns=True
    )
    row_with_rank = col("row").withField(
        "rank", expr(f"if(rank <= {sample_size}, rank, NULL)")
    )
    return all_rows.select(row_with_rank.alias("row")).select("row.*")


def _count_buckets(df: DataFrame, features: NgramFeatures) -> np.ndarray:
    def count_partition(batches: Batches) -> Batches:
        totals = np.zeros(features.buckets, np.int64)
        for batch in slice_batches(batches):
            for ngrams in _extract_ngrams(batch["text"], features):
                totals += np.bincount(
                    ngrams.buckets.take(ngrams.indices), minlength=len(totals)
                )
        nonzero_buckets = np.flatnonzero(totals)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "total": totals[nonzero_buckets]}
        )

    partial_counts = df.select("text").mapInArrow(
        count_partition, "bucket bigint, total bigint"
    )
    bucket_totals = aggregate(partial_counts, "bucket", total="sum(total)").toArrow()
    counts = np.zeros(features.buckets, np.int64)
    counts[bucket_totals["bucket"].to_numpy()] = bucket_totals["total"].to_numpy()
    return counts


def _compute_weights(gains: LogRatioModel, texts: pa.Array) -> dict[str, np.ndarray]:
    counts, log_ratio_sums = [], 0
    for ngrams in _extract_ngrams(texts, gains.features):
        prefix_sums = lengths_to_offsets(
            gains.values.take(ngrams.buckets).take(ngrams.indices)
        )
        log_ratio_sums += np.diff(prefix_sums[ngrams.offsets])
        counts.append(np.diff(ngrams.offsets))
    n_features = sum(counts)
    return {
        "n_words": counts[0],
        "n_features": n_features,
        "weight": log_ratio_sums // np.maximum(n_features, 1),
    }


def _extract_ngrams(texts: pa.Array, features: NgramFeatures) -> Iterator[_Ngrams]:
    """Yield the unigrams of ``texts``, then the bigrams, and so on up to ``features.longest``."""
    token_lists = pc.split_pattern_regex(
        pc.ascii_lower(texts).cast(pa.large_binary()), _SEPARATORS
    )
    tokens = pc.list_flatten(token_lists)
    is_nonempty = pc.greater(pc.binary_length(tokens), 0)
    words = pc.dictionary_encode(tokens.filter(is_nonempty))
    doc_indices = pc.list_parent_indices(token_lists).filter(is_nonempty).to_numpy()
    has_next_word = np.diff(doc_indices, append=-1) == 0

    vocabulary = words.dictionary.to_numpy(False)
    word_ids = words.indices.to_numpy()
    crcs = np.fromiter(map(zlib.crc32, vocabulary), np.int64)
    indices = word_ids
    ends = np.arange(len(doc_indices))
    for prefix_length in range(features.longest):
        if prefix_length:
            can_extend = has_next_word[ends]
            ends = ends[can_extend] + 1
            pairs = pc.dictionary_encode(
                indices[can_extend].astype(np.int64) << 32 | word_ids[ends]
            )
            prefix_ids, last_word_ids = np.divmod(pairs.dictionary.to_numpy(), 1 << 32)
            # Compute each CRC incrementally from its prefix's CRC to avoid building n-gram strings.
            prefix_crcs = np.fromiter(
                map(partial(zlib.crc32, b" "), crcs.tolist()), np.int64
            )
            crcs = np.fromiter(
                map(
                    zlib.crc32,
                    vocabulary[last_word_ids],
                    prefix_crcs[prefix_ids].tolist(),
                ),
                np.int64,
            )
            indices = pairs.indices.to_numpy()
        offsets = np.searchsorted(doc_indices[ends], np.arange(len(texts) + 1))
        yield _Ngrams(crcs % features.buckets, indices, offsets)
