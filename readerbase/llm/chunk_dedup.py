"""Passage-level deduplication using content-defined chunking.

A rolling gear hash covers the last 16 bytes, and text is split wherever the hash is a local minimum
within a given radius (Bjorner, Blass and Gurevich, 2010). A boundary depends only on nearby bytes,
so an insertion affects only the chunks it touches. In text with a short period the minima tie, so
chunks consist of whole periods. Chunks are compared by their 128-bit digests.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from readerbase.llm.arrays import (
    concat_ranges,
    repeated,
    run_start_mask,
    sliding_window_min,
)
from readerbase.llm.documents import select_keyed_text, total_text_bytes
from readerbase.llm.exchange import (
    Batches,
    BucketPayloads,
    bucket_count,
    partition_by_hash,
    map_reduce,
    get_doc_keys,
    pack_records,
    settle,
    unpack_records,
)
from readerbase.llm.removal import (
    SPAN_ROWS_DDL,
    remove_spans,
    partition_resolved_spans,
    collect_span_rows,
)
from readerbase.llm.texts import TextBuffer
from readerbase.operators.frames import assign

# Shorter runs of duplicate chunks are common phrases rather than copied passages.
MIN_RUN_BYTES = 100
CHUNKS_PER_BUCKET = 1_000_000

_GEAR = np.array(
    [xxhash.xxh32_intdigest(bytes([code])) for code in range(256)], np.uint32
)
_GEAR_SHIFT = 2
_GEAR_WINDOW = 32 // _GEAR_SHIFT
_CHUNK_DTYPE = np.dtype(
    [
        ("high", "u8"),
        ("low", "u8"),
        ("id", "i8"),
        ("text_hash", "i8"),
        ("start", "i4"),
        ("end", "i4"),
    ]
)


@dataclass(frozen=True)
class Chunker:
    """Splits text into chunks averaging ``2 * radius`` bytes, forcing a split at ``longest``."""

    radius: int = 20
    longest: int = 256

    def bounds(self, texts: TextBuffer) -> np.ndarray:
        """Return chunk start offsets plus the final end offset, aligned to UTF-8 characters."""
        # Doubling the window is equivalent to rolling ``hash = (hash << shift) + gear[byte]``.
        hashes, window = _GEAR.take(texts.codes), 1
        while window < _GEAR_WINDOW:
            hashes[window:] += hashes[:-window] << _GEAR_SHIFT * window
            window *= 2

        radius = self.radius
        window_min = sliding_window_min(hashes, radius)
        neighbor_min = np.minimum(window_min[: -radius - 1], window_min[radius + 1 :])
        cuts = np.flatnonzero(hashes[radius:-radius] <= neighbor_min) + radius + 1
        doc_indices = texts.owner(cuts)
        has_left_context = cuts - radius - _GEAR_WINDOW >= texts.offsets[doc_indices]
        has_right_context = cuts + radius <= texts.offsets[doc_indices + 1]
        bounds = np.union1d(
            self._bundled(cuts[has_left_context & has_right_context]), texts.offsets
        )

        chunk_counts = -(-np.diff(bounds) // self.longest)
        starts = (
            np.repeat(bounds[:-1], chunk_counts)
            + concat_ranges(0, chunk_counts) * self.longest
        )
        doc_starts = texts.offsets[texts.owner(starts)]
        for _ in range(3):
            starts -= (texts.codes[starts] & 0xC0 == 0x80) & (starts > doc_starts)
        return np.append(starts[run_start_mask(starts)], len(texts.data))

    def _bundled(self, cuts: np.ndarray) -> np.ndarray:
        """Merge short periods into chunks longer than the radius, to avoid splitting at every byte.

        A run's trailing periods stay unmerged, so runs of any length yield the same two distinct
        chunks.
        """
        gaps = np.diff(cuts)
        run_lengths = np.diff(np.flatnonzero(run_start_mask(gaps)), append=len(gaps))
        position = concat_ranges(0, run_lengths)
        group_size = self.radius // gaps + 1
        in_last_group = (
            position // group_size
            == np.repeat(run_lengths - 1, run_lengths) // group_size
        )
        return np.append(
            cuts[:-1][in_last_group | (position % group_size == 0)], cuts[-1:]
        )


def remove_repeated_chunks(
    docs: DataFrame, chunker: Chunker = Chunker(), min_run_bytes: int = MIN_RUN_BYTES
) -> DataFrame:
    """Remove every run of duplicate chunks that is at least ``min_run_bytes`` long.

    A chunk is a duplicate if it also occurs under a smaller ``doc_id`` (nulls last) or earlier in
    the same text, so the first occurrence of a passage is kept. Rows with the same ID and text are
    treated as one document and get the same result. Adds ``n_bytes``, ``n_removed``, ``n_spans``,
    the removed ``spans`` as UTF-8 byte offsets, and the remaining text as ``kept``.
    """
    estimated_chunks = total_text_bytes(docs) // (2 * chunker.radius + 1) + docs.count()
    buckets = bucket_count(docs.sparkSession, estimated_chunks, CHUNKS_PER_BUCKET)
    mapper = partial(_map_chunks, chunker, buckets)
    spans = map_reduce(
        select_keyed_text(docs), mapper, _reduce_chunks, buckets, SPAN_ROWS_DDL
    )
    return assign(
        remove_spans(docs, settle(spans), min_run_bytes), kept="CAST(kept AS string)"
    )


def _map_chunks(chunker: Chunker, buckets: int, load: Batches) -> Batches:
    """Deduplicate chunks map-side and partition the first occurrences by digest.

    Only the first occurrence in ``load`` can be the global first; the rest are known duplicates.
    """
    chunks = np.concatenate([_compute_chunks(chunker, batch) for batch in load])
    is_duplicate = _duplicate_mask(chunks)
    first_occurrences = chunks.compress(~is_duplicate)
    yield partition_by_hash(
        "chunks", first_occurrences, first_occurrences["low"], buckets
    )
    yield partition_resolved_spans(chunks.compress(is_duplicate), buckets)


def _reduce_chunks(inbox: BucketPayloads) -> Batches:
    chunks = unpack_records(_CHUNK_DTYPE, inbox["chunks"])
    yield collect_span_rows(chunks.compress(_duplicate_mask(chunks)), inbox)


def _compute_chunks(chunker: Chunker, batch: pa.RecordBatch) -> np.ndarray:
    texts = TextBuffer.of(batch["text"])
    bounds = chunker.bounds(texts)
    data = texts.data
    digest = xxhash.xxh3_128_digest
    digests = b"".join(
        [digest(data[start:end]) for start, end in pairwise(bounds.tolist())]
    )
    high, low = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
    doc_indices = texts.owner(bounds[:-1])
    starts = bounds[:-1] - texts.offsets[doc_indices]
    ends = bounds[1:] - texts.offsets[doc_indices]
    return pack_records(
        _CHUNK_DTYPE, high, low, *get_doc_keys(batch, doc_indices), starts, ends
    )


def _duplicate_mask(chunks: np.ndarray) -> np.ndarray:
    """Return a mask marking the chunks whose digest also occurs earlier in the corpus."""
    indices = repeated(chunks["high"])
    indices = indices[
        np.lexsort([chunks[name][indices] for name in reversed(_CHUNK_DTYPE.names)])
    ]
    fields = [chunks[name][indices] for name in _CHUNK_DTYPE.names]
    dense_rank = np.cumsum(run_start_mask(*fields))
    is_duplicate = np.zeros(len(chunks), bool)
    is_duplicate[indices] = dense_rank > np.maximum.accumulate(
        dense_rank * run_start_mask(*fields[:2])
    )
    return is_duplicate
