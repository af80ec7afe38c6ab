"""Detect benchmark contamination in training text using one FM-index per corpus shard.

Each task splits its documents into shards of a few megabytes, indexes their words, and runs a
backward search for every benchmark n-gram. Words are not hashed, so matches are exact. Each shard
is indexed only once, regardless of the benchmark size.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from readerbase.llm.arrays import (
    SPANS_DDL,
    flatten_spans,
    list_array,
    list_lengths,
    group_by_segment,
    merge_spans,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
    build_span_lists,
)
from readerbase.llm.exchange import Batches
from readerbase.llm.fm_index import NO_SYMBOL, FmIndex
from readerbase.llm.texts import (
    TextBuffer,
    Words,
    add_computed_columns,
    slice_batches,
    temp_column_name,
)
from readerbase.operators.frames import aggregate, assign, project, union_all
from readerbase.sources.scratch import ScratchSpace, materialize

NGRAM_SIZE = 10
SHARD_BYTES = 2 << 20
BENCHMARK_BLOCK_BYTES = 8 << 20
SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())

# Index symbols: the document separator, an out-of-vocabulary word, and the first vocabulary word.
_BOUNDARY, _ABSENT, _FIRST_WORD = 1, 2, 3
_RESULT_DDL = f"n_words bigint, n_hit bigint, item_ids array<string>, spans {SPANS_DDL}"
# Hits depend only on the text, so they are keyed by its digest. Their spans are word offsets until
# the final result converts them to byte offsets.
_DIGEST_SQL = "unhex(sha2(text, 256))"
_HITS_DDL = f"digest binary, item_ids array<string>, spans {SPANS_DDL}"


class _BenchmarkNgrams(NamedTuple):
    """Distinct n-grams as padded rows of word ids, with the ids of the items containing each."""

    vocabulary: pa.Array
    rows: np.ndarray
    item_ids: pa.Array


class _IndexShard(NamedTuple):
    """The FM-index, vocabulary and per-document word offsets of one shard."""

    fm_index: FmIndex
    vocabulary: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, words: Words) -> _IndexShard:
        symbols = np.insert(words.ids + _FIRST_WORD, words.offsets[1:], _BOUNDARY)
        fm_index = FmIndex(symbols, len(words.vocabulary) + _FIRST_WORD)
        return cls(fm_index, words.vocabulary, words.offsets)

    def search(self, phrases: _BenchmarkNgrams) -> tuple[pa.Array, pa.Array]:
        """Return the matching item ids and the merged word spans for each document."""
        num_docs = len(self.offsets) - 1
        ngram_ids, docs, starts = self._occurrences(phrases)
        ends = starts + (phrases.rows != NO_SYMBOL).sum(axis=1)[ngram_ids]
        word_spans = build_span_lists(*merge_spans(docs, starts, ends), num_docs)
        docs, ngram_ids = np.divmod(np.unique(docs << 32 | ngram_ids), 1 << 32)
        return (
            _union_item_ids(docs, phrases.item_ids.take(ngram_ids), num_docs),
            word_spans,
        )

    def _occurrences(
        self, phrases: _BenchmarkNgrams
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the n-gram index, document index and in-document word offset of every match."""
        word_ids = pc.index_in(phrases.vocabulary, self.vocabulary).fill_null(
            _ABSENT - _FIRST_WORD
        )
        word_to_symbol = np.append(word_ids.to_numpy() + _FIRST_WORD, NO_SYMBOL).astype(
            np.int32
        )
        patterns = word_to_symbol[phrases.rows]
        candidates = np.flatnonzero((patterns != _ABSENT).all(axis=1))
        pattern_ids, positions = self.fm_index.find(patterns[candidates])
        doc_starts = self.offsets + np.arange(len(self.offsets))
        docs = np.searchsorted(doc_starts, positions, "right") - 1
        return candidates[pattern_ids], docs, positions - doc_starts[docs]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Flag spans of each document that match ``ngram_size`` consecutive words of a benchmark item.

    Both inputs are read from ``text``. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A to Z lower-cased. An item shorter than ``ngram_size`` words is a single
    n-gram, and an item with no words is ignored. Adds the columns ``n_words``, ``n_hit`` (words
    covered by a match), ``item_ids`` (distinct and sorted, as strings), ``spans`` (merged ranges of
    matched words, as UTF-8 byte offsets) and ``contaminated``. An item with a null id produces hits
    but is omitted from ``item_ids``.

    The benchmark is broadcast in blocks of about ``block_bytes``. A single block is searched as the
    shards are indexed, without a shuffle. With multiple blocks, the indexes are materialized and
    searched once per block, and the hits are joined back to the documents. The result is the same.
    """
    items = project(benchmark, "text", item_id="CAST(item_id AS string)").filter(
        "text IS NOT NULL"
    )
    total_bytes = (
        aggregate(items, size="sum(octet_length(text) + 16)").first().size or 0
    )
    num_blocks = total_bytes // block_bytes + 1
    block_dfs = (
        items.filter(f"pmod(xxhash64(item_id, text), {num_blocks}) = {n}")
        for n in range(num_blocks)
    )
    blocks = (
        _build_benchmark_ngrams(block.distinct().toArrow(), ngram_size)
        for block in block_dfs
    )
    if num_blocks == 1:
        result = add_computed_columns(
            docs,
            partial(_search_texts, *blocks),
            _RESULT_DDL,
            "text",
            limit=shard_bytes,
        )
    else:
        join_key = temp_column_name()
        hits = _find_hits_by_text(docs, blocks, shard_bytes)
        keyed = assign(docs.drop("item_ids", "spans"), **{join_key: _DIGEST_SQL})
        joined = keyed.join(
            hits.withColumnRenamed("digest", join_key), join_key, "left"
        ).drop(join_key)
        result = add_computed_columns(
            joined, _build_result_from_hits, _RESULT_DDL, "text", "item_ids", "spans"
        )
    return assign(result, contaminated="n_hit > 0")


def remove_contaminated_spans(found: DataFrame) -> DataFrame:
    """Remove the ``spans`` of ``find_contamination`` from ``text``. Null text becomes empty."""

    def remove_spans(column: pa.Array, spans: pa.Array) -> dict[str, pa.Array]:
        return {"text": TextBuffer.of(column).without(*flatten_spans(spans)).to_arrow()}

    return add_computed_columns(found, remove_spans, "text string", "text", "spans")


def _build_benchmark_ngrams(items: pa.Table, ngram_size: int) -> _BenchmarkNgrams:
    _, words = _words(items["text"].combine_chunks())
    ngram_counts = np.maximum(
        words.counts - ngram_size + 1, np.minimum(words.counts, 1)
    )
    item_indices = lengths_to_segment_ids(ngram_counts)
    positions = concat_ranges(words.offsets[:-1], ngram_counts)[:, None] + np.arange(
        ngram_size
    )
    in_bounds = positions < words.offsets[item_indices + 1, None]
    ngrams = np.where(in_bounds, words.ids.take(positions, mode="clip"), NO_SYMBOL)
    order = np.lexsort(ngrams.T)
    run_starts = np.flatnonzero(run_start_mask(*ngrams[order].T))
    item_ids = items["item_id"].combine_chunks().take(item_indices[order])
    return _BenchmarkNgrams(
        words.vocabulary,
        ngrams[order[run_starts]],
        list_array(np.append(run_starts, len(order)), item_ids),
    )


def _find_hits_by_text(
    docs: DataFrame, blocks: Iterable[_BenchmarkNgrams], shard_bytes: int
) -> DataFrame:
    """Return one ``_HITS_DDL`` row per distinct text that contains an n-gram from any block."""
    texts = project(docs, "text", digest=_DIGEST_SQL)
    with ScratchSpace() as scratch:
        shards = scratch.keep(
            texts.mapInArrow(partial(_index_shards, shard_bytes), "shard binary")
        )
        block_hits = (
            shards.mapInArrow(partial(_search_shards, block), _HITS_DDL)
            for block in blocks
        )
        hits = union_all([*map(scratch.keep, block_hits)])
        agg_exprs = {
            name: f"flatten(collect_set({name}))" for name in ("item_ids", "spans")
        }
        # Materialize the hits so Spark can split the skewed join for a heavily duplicated text.
        return materialize(aggregate(hits, "digest", **agg_exprs))


def _index_shards(shard_bytes: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches, shard_bytes):
        shard = _IndexShard.of(_words(batch["text"])[1])
        serialized = cloudpickle.dumps((batch["digest"].to_pylist(), shard))
        yield pa.record_batch({"shard": [zstandard.compress(serialized, 1)]})


def _search_shards(phrases: _BenchmarkNgrams, batches: Batches) -> Batches:
    for compressed in (row.as_py() for batch in batches for row in batch["shard"]):
        digests, shard = cloudpickle.loads(zstandard.decompress(compressed))
        item_ids, word_spans = shard.search(phrases)
        hits = pa.record_batch(
            {"digest": pa.array(digests, pa.binary()), "item_ids": item_ids}
        )
        yield hits.append_column("spans", word_spans).filter(
            list_lengths(word_spans) > 0
        )


def _search_texts(
    phrases: _BenchmarkNgrams, column: pa.Array
) -> dict[str, np.ndarray | pa.Array]:
    texts, words = _words(column)
    return _build_result_columns(texts, words, *_IndexShard.of(words).search(phrases))


def _build_result_from_hits(
    column: pa.Array, *hits: pa.Array
) -> dict[str, np.ndarray | pa.Array]:
    return _build_result_columns(*_words(column), *hits)


def _words(column: pa.Array) -> tuple[TextBuffer, Words]:
    texts = TextBuffer.of(column).lower()
    return texts, Words.of(texts, SEPARATORS)


def _build_result_columns(
    texts: TextBuffer, words: Words, item_ids: pa.Array, word_spans: pa.Array
) -> dict[str, np.ndarray | pa.Array]:
    """Build the ``_RESULT_DDL`` columns, deduplicating item ids and merging overlapping spans."""
    docs, starts, ends = merge_spans(*flatten_spans(word_spans))
    word_offsets = words.offsets[docs]
    byte_offsets = texts.offsets[docs]
    byte_starts = words.starts[word_offsets + starts] - byte_offsets
    byte_ends = words.ends[word_offsets + ends - 1] - byte_offsets
    return {
        "n_words": words.counts,
        "n_hit": np.bincount(docs, ends - starts, texts.size),
        "item_ids": _union_item_ids(np.arange(texts.size), item_ids, texts.size),
        "spans": build_span_lists(docs, byte_starts, byte_ends, texts.size),
    }


def _union_item_ids(docs: np.ndarray, item_lists: pa.Array, size: int) -> pa.Array:
    """Return the sorted, distinct item ids across all lists of each document."""
    pairs = pa.table(
        {"doc": np.repeat(docs, list_lengths(item_lists)), "id": item_lists.flatten()}
    )
    pairs = pairs.drop_null().group_by(["doc", "id"], use_threads=False).aggregate([])
    pairs = pairs.sort_by([("doc", "ascending"), ("id", "ascending")])
    return group_by_segment(pairs["doc"].to_numpy(), size, pairs["id"].combine_chunks())
