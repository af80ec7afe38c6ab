"""Rank a corpus against a set of query items with BM25, using dense matrix multiplication.

1. One pass over the texts builds *tiles*: inverted indexes of a few hundred documents each. A
   fixed-size Bloom filter drops nearly all terms that do not appear in any item.
2. Aggregating the tiles gives the corpus statistics and the IDF weights of the items' terms.
3. Items are broadcast in blocks of bounded size. Each pair of item and document tiles is expanded
   to dense matrices over only their shared terms, and BLAS multiplies weights by impacts.
4. Each task keeps only its top k documents per item, and two small shuffles merge the results.

Weights and impacts are integers, and each product covers few enough terms that no sum reaches 2**53.
The float64 result is therefore exact regardless of BLAS summation order, and ties compare equal.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from readerbase.llm.arrays import (
    list_array,
    list_lengths,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from readerbase.llm.decontamination import SEPARATORS
from readerbase.llm.exchange import Batches, settle
from readerbase.llm.texts import TextBuffer, Words, add_computed_columns, slice_batches
from readerbase.operators.frames import aggregate, from_records, project, union_all
from readerbase.operators.joins import lookup_join
from readerbase.sources.scratch import ScratchSpace

FILTER_BITS = 1 << 23
FLOAT64_EXACT_LIMIT = 2**53
# Each item's per-task top-k results are merged in this many groups before the final merge.
MERGE_GROUPS = 512

_POSTING_DTYPE = np.dtype([("doc", "i4"), ("count", "i4")])
_RANKING_ORDER = [
    ("item", "ascending"),
    ("score", "descending"),
    ("doc_id", "ascending"),
]


class BM25Params(NamedTuple):
    """BM25 term saturation ``k1`` in tenths and length normalisation ``b`` in hundredths."""

    k1: int = 8
    b: int = 90


class TilingConfig(NamedTuple):
    """Maximum dimensions of a dense matrix product, and bytes of item terms per broadcast block.

    These limits bound memory use and never affect results. An oversized item gets its own block.
    """

    items: int = 64
    terms: int = 512
    docs: int = 1024
    block_bytes: int = 8 << 20


class _CorpusStats(NamedTuple):
    """The number of documents with at least one term, and their total term count."""

    docs: int
    terms: int


class _ImpactIndex(NamedTuple):
    """A tile's inverted index: term ``i`` has ``counts[i]`` postings starting at ``starts[i]``."""

    starts: np.ndarray
    counts: np.ndarray
    docs: np.ndarray
    values: np.ndarray
    size: int


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    scoring: BM25Params = BM25Params(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return the top ``k`` ``docs`` (doc_id, text) for each of the ``items`` (item_id, text).

    The result has ``item_id``, a 1-based ``rank``, ``doc_id`` and ``score``, for positive scores
    only. Ties are broken by id, nulls last. Terms are runs of ASCII letters, digits and non-ASCII
    characters, with A to Z lower-cased; a null text has no terms.

    For N documents with L terms in total, a term with document frequency df has weight
    floor(1000 ln((2N + 2) / (2 df + 1))). Its impact on a document of n terms with term frequency tf
    is 10**9 tf div (1000 tf + k1 m), where m = 100 - b + (b n N div L). The score is the sum of
    weight times impact over the item's distinct terms.

    ``docs`` is not deduplicated, so a duplicate row can be ranked twice. Rows of ``items`` with the
    same id, including null, are treated as one item. Other columns of either table are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    doc_id_type = dict(docs.dtypes)["doc_id"]
    item_id_type = dict(items.dtypes)["item_id"]
    hit_ddl = f"item_id {item_id_type}, doc_id {doc_id_type}, score bigint"
    tile_ddl = (
        f"doc_ids array<{doc_id_type}>, lengths array<bigint>, n_docs bigint, n_terms bigint,"
        " terms array<binary>, doc_counts array<bigint>, postings binary"
    )
    with ScratchSpace() as scratch:
        item_terms = settle(_extract_item_terms(items), scratch)
        index_partition = partial(
            _index_documents, _build_term_filter(item_terms), tiling.docs
        )
        tiles = settle(
            docs.select("doc_id", "text").mapInArrow(index_partition, tile_ddl), scratch
        )
        totals = aggregate(tiles, docs="sum(n_docs)", terms="sum(n_terms)").first()
        corpus = _CorpusStats(totals.docs or 0, totals.terms or 0)
        weighted_items = settle(
            _compute_item_weights(item_terms, tiles, corpus, scratch), scratch
        )

        results = [from_records(docs.sparkSession, [], f"{hit_ddl}, rank int")]
        for block in _blocks(weighted_items, tiling.block_bytes):
            search_partition = partial(_search, block, corpus, k, scoring, tiling)
            results.append(
                settle(
                    _merge_top_k(tiles.mapInArrow(search_partition, hit_ddl), k),
                    scratch,
                )
            )
        return settle(union_all(results).select("item_id", "rank", "doc_id", "score"))


def _words(column: pa.Array) -> Words:
    return Words.of(TextBuffer.of(column).lower(), SEPARATORS)


def _extract_item_terms(items: DataFrame) -> DataFrame:
    def tokenize(column: pa.Array) -> dict[str, pa.Array]:
        words = _words(column)
        return {"terms": list_array(words.offsets, words.vocabulary.take(words.ids))}

    tokenized = add_computed_columns(
        items.select("item_id", "text"), tokenize, "terms array<binary>", "text"
    )
    return project(tokenized, "item_id", term="explode(terms)").distinct()


def _build_term_filter(item_terms: DataFrame) -> np.ndarray:
    """Build a single-hash Bloom filter of the item terms. False positives only cost space."""
    bits = project(item_terms, bit=f"crc32(term) % {FILTER_BITS}")
    bitmap_words = aggregate(
        bits, "bit DIV 64 AS place", word="bit_or(shiftleft(1L, int(bit % 64)))"
    )
    collected = bitmap_words.toArrow()
    mask = np.zeros(FILTER_BITS // 64, np.int64)
    mask[collected["place"].to_numpy()] = collected["word"].to_numpy()
    return mask


def _index_documents(mask: np.ndarray, docs_per_tile: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        for start in range(0, len(batch), docs_per_tile):
            yield _build_tile(mask, batch.slice(start, docs_per_tile).sort_by("doc_id"))


def _build_tile(mask: np.ndarray, docs: pa.RecordBatch) -> pa.RecordBatch:
    """Build a one-row tile from documents sorted by id, with postings for terms that pass the filter."""
    words = _words(docs["text"])
    bits = (
        np.fromiter(map(zlib.crc32, words.vocabulary.to_numpy(False)), np.int64)
        % FILTER_BITS
    )
    passes_filter = (mask[bits // 64] >> bits % 64 & 1).astype(bool)[words.ids]
    term_doc_keys = (
        words.ids[passes_filter].astype(np.int64) << 32 | words.owners[passes_filter]
    )
    unique_keys, term_freqs = np.unique(term_doc_keys, return_counts=True)
    term_ids, doc_counts = np.unique(unique_keys >> 32, return_counts=True)
    postings = np.empty(len(unique_keys), _POSTING_DTYPE)
    postings["doc"], postings["count"] = unique_keys & 0xFFFFFFFF, term_freqs

    def to_single_list(values: np.ndarray | pa.Array) -> pa.Array:
        return list_array(np.array([0, len(values)]), values)

    tile = {
        "doc_ids": to_single_list(docs["doc_id"]),
        "lengths": to_single_list(words.counts),
        "n_docs": [np.count_nonzero(words.counts)],
        "n_terms": [len(words.ids)],
        "terms": to_single_list(words.vocabulary.take(term_ids).cast(pa.binary())),
        "doc_counts": to_single_list(doc_counts),
        "postings": [postings.tobytes()],
    }
    return pa.record_batch(tile)


def _compute_item_weights(
    item_terms: DataFrame, tiles: DataFrame, corpus: _CorpusStats, scratch: ScratchSpace
) -> DataFrame:
    """Return each item's (term, weight) ``entries`` with positive weight and their ``size`` in bytes."""
    tile_doc_freqs = project(
        tiles, "inline(arrays_zip(terms, doc_counts)) AS (term, docs)"
    )
    idf_expr = f"floor(1000 * ln({2 * corpus.docs + 2}D / (2 * sum(docs) + 1)))"
    weights = settle(aggregate(tile_doc_freqs, "term", weight=idf_expr), scratch)
    return aggregate(
        lookup_join(item_terms, weights, "term", spread_by="item_id").where(
            "weight > 0"
        ),
        "item_id",
        entries="collect_list(struct(term, weight))",
        size="sum(octet_length(term) + 16)",
    )


def _blocks(weighted_items: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Stream the items to the driver as Arrow tables of at most ``max_bytes``, one at a time."""
    total_bytes = aggregate(weighted_items, size="sum(size)").first().size or 0
    schema = to_arrow_schema(weighted_items.schema)
    block = []
    block_bytes = 0
    for item in weighted_items.repartition(
        total_bytes // max_bytes + 1
    ).toLocalIterator():
        if block and block_bytes + item.size > max_bytes:
            yield pa.Table.from_pylist(block, schema)
            block, block_bytes = [], 0
        block.append(item.asDict(recursive=True))
        block_bytes += item.size
    if block:
        yield pa.Table.from_pylist(block, schema)


def _search(
    block: pa.Table,
    corpus: _CorpusStats,
    k: int,
    scoring: BM25Params,
    tiling: TilingConfig,
    batches: Batches,
) -> Batches:
    """Yield the top ``k`` documents in a partition's tiles for each item in ``block``."""
    entries = block["entries"].combine_chunks()
    terms, weights = entries.flatten().flatten()
    terms = terms.dictionary_encode()
    weights = weights.to_numpy()
    entry_items = lengths_to_segment_ids(list_lengths(entries))
    offsets = lengths_to_offsets(list_lengths(entries))
    # Track the minimum score a document needs to enter each item's top k.
    top_hits = []
    min_scores = np.ones(len(block), np.int64)
    for tile in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        impacts = _compute_impacts(tile, corpus, scoring)
        doc_ids = tile["doc_ids"].flatten()
        term_indices = pc.index_in(terms.dictionary, tile["terms"].flatten()).fill_null(
            -1
        )
        term_indices = term_indices.take(terms.indices).to_numpy()
        for start in range(0, len(block), tiling.items):
            end = min(start + tiling.items, len(block))
            matched = offsets[start] + np.flatnonzero(
                term_indices[offsets[start] : offsets[end]] >= 0
            )
            scores = _score_tile(
                entry_items[matched] - start,
                term_indices[matched],
                weights[matched],
                end - start,
                impacts,
                tiling.terms,
            )
            item_indices, doc_indices = np.nonzero(
                _top_k_mask(scores, k) & (scores >= min_scores[start:end, None])
            )
            new_hits = {
                "item": item_indices + start,
                "doc_id": doc_ids.take(doc_indices),
                "score": scores[item_indices, doc_indices],
            }
            top_hits.append(pa.table(new_hits))
        candidates = pa.concat_tables(top_hits).sort_by(_RANKING_ORDER)
        item_indices = candidates["item"].to_numpy()
        ranks = np.arange(len(item_indices)) - np.searchsorted(
            item_indices, item_indices
        )
        min_scores[item_indices[ranks == k - 1]] = candidates["score"].to_numpy()[
            ranks == k - 1
        ]
        top_hits = [candidates.filter(ranks < k)]
    for hits in top_hits:
        yield from hits.set_column(
            0, "item_id", block["item_id"].take(hits["item"])
        ).to_batches()


def _compute_impacts(
    tile: pa.RecordBatch, corpus: _CorpusStats, scoring: BM25Params
) -> _ImpactIndex:
    # Use Python integers because document length times corpus size can overflow int64.
    lengths, (k1, b) = tile["lengths"].flatten().to_pylist(), scoring
    norms = np.array([100 - b + b * n * corpus.docs // corpus.terms for n in lengths])
    postings = np.frombuffer(tile["postings"][0].as_py(), _POSTING_DTYPE)
    doc_indices = postings["doc"]
    term_freqs = postings["count"].astype(np.int64)
    impacts = 10**9 * term_freqs // (1000 * term_freqs + k1 * norms[doc_indices])
    doc_counts = tile["doc_counts"].flatten().to_numpy()
    return _ImpactIndex(
        lengths_to_offsets(doc_counts), doc_counts, doc_indices, impacts, len(lengths)
    )


def _score_tile(
    item_indices: np.ndarray,
    term_indices: np.ndarray,
    weights: np.ndarray,
    num_items: int,
    impacts: _ImpactIndex,
    most_terms: int,
) -> np.ndarray:
    """Score items, given as sparse (item, term, weight) entries, against every document in a tile."""
    max_product = int(weights.max(initial=1)) * int(impacts.values.max(initial=1))
    chunk_size = min(most_terms, (FLOAT64_EXACT_LIMIT - 1) // max_product)
    shared_terms, columns = np.unique(term_indices, return_inverse=True)
    scores = np.zeros((num_items, impacts.size), np.int64)
    for start in range(0, len(shared_terms), chunk_size):
        chunk_terms = shared_terms[start : start + chunk_size]
        in_chunk = columns // chunk_size == start // chunk_size
        weight_matrix = np.zeros((num_items, len(chunk_terms)))
        impact_matrix = np.zeros((len(chunk_terms), impacts.size))
        weight_matrix[item_indices[in_chunk], columns[in_chunk] - start] = weights[
            in_chunk
        ]
        postings = concat_ranges(
            impacts.starts[chunk_terms], impacts.counts[chunk_terms]
        )
        impact_matrix[
            lengths_to_segment_ids(impacts.counts[chunk_terms]), impacts.docs[postings]
        ] = impacts.values[postings]
        scores += (weight_matrix @ impact_matrix).astype(np.int64)
    return scores


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the top ``k`` scores in each row, breaking ties by lowest column index."""
    cutoff_index = max(scores.shape[1] - k, 0)
    cutoff = np.partition(scores, cutoff_index, axis=1)[:, cutoff_index, None]
    is_above = scores > cutoff
    is_tied = scores == cutoff
    return is_above | is_tied & (
        is_tied.cumsum(axis=1) <= k - is_above.sum(axis=1, keepdims=True)
    )


def _merge_top_k(hits: DataFrame, k: int) -> DataFrame:
    hits = project(hits, "*", part=f"spark_partition_id() % {MERGE_GROUPS}")
    for partition_cols in ("item_id, part", "item_id"):
        rank_expr = f"row_number() OVER (PARTITION BY {partition_cols} ORDER BY score DESC, doc_id NULLS LAST)"
        hits = project(
            hits, "item_id", "doc_id", "score", "part", rank=rank_expr
        ).where(f"rank <= {k}")
    return hits.drop("part")
