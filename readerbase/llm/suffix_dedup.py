"""Exact substring deduplication using a distributed merge sort of suffixes.

Sorting every suffix would shuffle hundreds of times the corpus size, so only suffixes at *anchors*
are sorted. A window's anchor is the position of the minimum hash in its first half, so identical
windows select the same anchor (winnowing; Schleimer, Wilkerson and Aiken, 2003). The half window
starting at an anchor is its *core*.

1. Cores are counted by fingerprint. A core that occurs only once cannot be in a repeated window.
2. Map tasks sort the suffixes at the remaining anchors and emit front-coded runs, partitioned by core.
3. Each bucket merges its runs with a loser tree, which also yields the longest common prefix (LCP)
   of adjacent suffixes. With the bytes before the anchors, this gives the exact extent of each match.

Hashes are used only to select and partition suffixes; windows are compared byte for byte.
Word-level passages use the same sort after being encoded as strings of fixed-width word codes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from readerbase.llm.arrays import (
    SPANS_DDL,
    flatten_spans,
    merge_spans,
    run_start_mask,
    build_span_lists,
    sliding_window_min,
)
from readerbase.llm.documents import DOC_KEY, select_keyed_text
from readerbase.llm.exchange import (
    Batches,
    BucketPayloads,
    bucket_count,
    map_reduce,
    get_doc_keys,
    build_messages,
    settle,
)
from readerbase.llm.removal import (
    SPAN_DTYPE,
    SPAN_ROWS_DDL,
    remove_spans,
    partition_resolved_spans,
    collect_span_rows,
)
from readerbase.llm.suffix_runs import (
    Run,
    Suffix,
    common_prefix,
    merge_runs,
    read_run,
    write_run,
)
from readerbase.llm.texts import (
    TextBuffer,
    Words,
    add_computed_columns,
    mix_hashes,
    slice_batches,
)
from readerbase.operators.frames import aggregate
from readerbase.operators.joins import lookup_join
from readerbase.sources.scratch import ScratchSpace

MIN_MATCH_BYTES = 400
PASSAGE_WORDS = 51
WORD_CODE_BYTES = 5
# A core in more documents than this is a hot key: its windows are partitioned individually to avoid skew.
HOT_CORE_THRESHOLD = 20_000
SUFFIXES_PER_BUCKET = 100_000

# Keep slices small enough that the 8-byte hashes of all their positions fit in the CPU cache.
_SCAN_BYTES = 128 << 10
_CORE_COUNTS_SCHEMA = "id bigint, text_hash bigint, core bigint, occurrences bigint"

# Encodes a text column as the bytes whose suffixes are sorted.
_TextEncoder = Callable[[pa.Array], TextBuffer]


class _Anchors(NamedTuple):
    """Anchors in a text buffer. Each start and end bound the windows that selected that anchor."""

    owners: np.ndarray
    starts: np.ndarray
    positions: np.ndarray
    ends: np.ndarray
    cores: np.ndarray


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = MIN_MATCH_BYTES,
    hot_threshold: int = HOT_CORE_THRESHOLD,
) -> DataFrame:
    """Remove every substring of at least ``length`` bytes that occurs more than once in the corpus.

    Matches may overlap or be in the same document, but never cross document boundaries. All
    occurrences are removed, and a duplicate row is treated like a copy with a different id. Adds
    ``n_bytes``, ``n_removed``, ``n_spans``, the removed ``spans`` and the ``kept`` bytes, which may
    be cut in the middle of a multi-byte character.
    """
    with ScratchSpace() as scratch:
        spans = settle(
            _find_repeated_spans(
                select_keyed_text(docs), TextBuffer.of, length, hot_threshold, scratch
            )
        )
    return remove_spans(docs, spans)


def find_repeated_passages(
    docs: DataFrame,
    min_words: int = PASSAGE_WORDS,
    hot_threshold: int = HOT_CORE_THRESHOLD,
) -> DataFrame:
    """Find repeated passages of at least ``min_words`` words, regardless of their length in bytes.

    Words are split on whitespace and compared by 40-bit hash codes. Returns one row per ``DOC_KEY``
    with a repeated passage, for use with ``join_on_doc_key``: the merged ``passages`` as ranges of
    word indices, and ``n_passage_words``. Matches follow the rules of ``remove_repeated_substrings``.
    """
    with ScratchSpace() as scratch:
        length = min_words * WORD_CODE_BYTES
        spans = _find_repeated_spans(
            select_keyed_text(docs), _encode_words, length, hot_threshold, scratch
        )
        spans_by_doc = aggregate(
            spans, *DOC_KEY, passages="collect_set(struct(start, end))"
        )
        ddl = f"passages {SPANS_DDL}, n_passage_words bigint"
        return settle(
            add_computed_columns(spans_by_doc, _to_word_spans, ddl, "passages")
        )


def _encode_words(column: pa.Array) -> TextBuffer:
    words = Words.of(TextBuffer.of(column))
    codes = words.window_hashes(1)[0].view(np.uint8).reshape(-1, 8)[:, :WORD_CODE_BYTES]
    return TextBuffer(codes.tobytes(), words.offsets * WORD_CODE_BYTES)


def _to_word_spans(spans: pa.Array) -> dict[str, np.ndarray | pa.Array]:
    """Convert byte spans over word codes to merged word spans, excluding partially matched codes."""
    doc_indices, starts, ends = flatten_spans(spans)
    word_starts = -(-starts // WORD_CODE_BYTES)
    word_ends = ends // WORD_CODE_BYTES
    doc_indices, starts, ends = merge_spans(doc_indices, word_starts, word_ends)
    return {
        "passages": build_span_lists(doc_indices, starts, ends, len(spans)),
        "n_passage_words": np.bincount(doc_indices, ends - starts, len(spans)),
    }


def _find_repeated_spans(
    texts: DataFrame,
    spell: _TextEncoder,
    length: int,
    hot_threshold: int,
    scratch: ScratchSpace,
) -> DataFrame:
    cores = settle(
        texts.mapInArrow(partial(_count_cores, spell, length), _CORE_COUNTS_SCHEMA),
        scratch,
    )
    core_counts = aggregate(cores, "core", docs="count(*)", total="sum(occurrences)")
    repeated_cores = settle(core_counts.filter("total > 1").drop("total"), scratch)
    cores_by_doc = aggregate(
        lookup_join(cores, repeated_cores, "core", spread_by="id").filter(
            "docs IS NOT NULL"
        ),
        *DOC_KEY,
        cores="collect_set(core)",
        crowded=f"collect_set(core) FILTER (WHERE docs > {hot_threshold})",
    )
    estimated_suffixes = (
        aggregate(
            repeated_cores,
            size=f"sum(docs * if(docs > {hot_threshold}, {length // 2}, 1))",
        )
        .first()
        .size
    )
    buckets = bucket_count(
        texts.sparkSession, estimated_suffixes or 0, SUFFIXES_PER_BUCKET
    )
    return map_reduce(
        texts.join(settle(cores_by_doc, scratch), list(DOC_KEY)),
        partial(_emit_sorted_runs, spell, length, buckets),
        partial(_merge_bucket, length),
        buckets,
        SPAN_ROWS_DDL,
    )


def _core_length(length: int) -> int:
    return length // 2 + 1


def _select_anchors(texts: TextBuffer, length: int) -> _Anchors:
    core_length = _core_length(length)
    data = texts.data
    ngrams = np.ndarray(len(data), "<u8", data + bytes(8), strides=1) << 8 * max(
        8 - core_length, 0
    )
    # Pack the position into the low bits so that hash ties resolve to the leftmost n-gram.
    keys = mix_hashes(ngrams) << 32 | np.arange(len(data), dtype=np.uint64)
    minimizers = sliding_window_min(keys, length - core_length + 1)
    first_windows = np.flatnonzero(run_start_mask(minimizers))
    positions = (minimizers[first_windows] & 0xFFFFFFFF).astype(np.int64)

    # Keep only the windows that lie entirely within their anchor's document.
    doc_indices = texts.owner(positions)
    last_windows = np.append(first_windows, len(minimizers))[1:] - 1
    starts = np.maximum(first_windows, texts.offsets[doc_indices])
    ends = np.minimum(last_windows + length, texts.offsets[doc_indices + 1])
    is_valid = ends - starts >= length
    digests = [
        xxhash.xxh3_64_digest(data[pos : pos + core_length])
        for pos in positions[is_valid].tolist()
    ]
    cores = np.frombuffer(b"".join(digests), np.int64)
    return _Anchors(
        doc_indices[is_valid],
        starts[is_valid],
        positions[is_valid],
        ends[is_valid],
        cores,
    )


def _count_cores(spell: _TextEncoder, length: int, batches: Batches) -> Batches:
    for batch in batches:
        core_batches = []
        for chunk in slice_batches([batch], _SCAN_BYTES):
            anchors = _select_anchors(spell(chunk["text"]), length)
            columns = [*get_doc_keys(chunk, anchors.owners), anchors.cores]
            core_batches.append(pa.record_batch(columns, [*DOC_KEY, "core"]))
        groups = pa.Table.from_batches(core_batches).group_by(
            [*DOC_KEY, "core"], use_threads=False
        )
        counts = groups.aggregate([([], "count_all")]).rename_columns(
            {"count_all": "occurrences"}
        )
        yield from counts.to_batches()


def _emit_sorted_runs(
    spell: _TextEncoder, length: int, buckets: int, load: Batches
) -> Batches:
    """Emit sorted suffix runs by bucket.

    Identical anchor contexts are resolved as duplicates on the map side, and only one is shuffled.
    """
    locations_by_context = defaultdict(list)
    for batch in slice_batches(load, _SCAN_BYTES):
        for context, location in _iter_candidate_anchors(
            batch, spell(batch["text"]), length
        ):
            locations_by_context[context].append(location)

    resolved_spans = [
        (*doc_key, start, start + len(text))
        for (text, _, _), locations in locations_by_context.items()
        if len(locations) > 1
        for *doc_key, start in locations
    ]
    yield partition_resolved_spans(np.array(resolved_spans, SPAN_DTYPE), buckets)

    keyed_suffixes = (
        pair
        for context, locations in locations_by_context.items()
        for pair in _anchor_suffixes(*context, locations[0], length)
    )
    while chunk := list(islice(keyed_suffixes, SUFFIXES_PER_BUCKET)):
        runs = defaultdict(list)
        for partition_key, suffix in chunk:
            runs[xxhash.xxh3_64_intdigest(partition_key) % buckets].append(suffix)
        yield build_messages(
            "run", {bucket: write_run(suffixes) for bucket, suffixes in runs.items()}
        )


def _anchor_suffixes(
    text: bytes,
    anchor_offset: int,
    is_hot: bool,
    location: tuple[int, int, int],
    length: int,
) -> Iterator[tuple[bytes, Suffix]]:
    """Yield the (partition key, suffix) pairs that represent an anchor's windows."""
    *doc_key, start = location
    if is_hot:
        for offset in range(len(text) - length + 1):
            window = text[offset : offset + length]
            yield window, Suffix(window, b"", *doc_key, start + offset)
    else:
        core = text[anchor_offset : anchor_offset + _core_length(length)]
        yield core, Suffix(
            text[anchor_offset:],
            text[:anchor_offset][::-1],
            *doc_key,
            start + anchor_offset,
        )


def _iter_candidate_anchors(
    batch: pa.RecordBatch, texts: TextBuffer, length: int
) -> Iterator[tuple[tuple, tuple]]:
    """Yield (context, location) for each anchor with a repeated core. The context is (window bytes,
    anchor offset, hot-key flag); the location is the document key and start offset of those bytes.
    """
    anchors = _select_anchors(texts, length)
    is_repeated = pc.is_in(anchors.cores, batch["cores"].flatten()).to_numpy(
        zero_copy_only=False
    )
    doc_indices, starts, positions, ends, cores = (
        column[is_repeated] for column in anchors
    )
    is_hot = np.isin(cores, batch["crowded"].flatten())
    windows = [
        texts.data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
    ]
    location_columns = (
        *get_doc_keys(batch, doc_indices),
        starts - texts.offsets[doc_indices],
    )
    return zip(
        zip(windows, (positions - starts).tolist(), is_hot.tolist()),
        zip(*(column.tolist() for column in location_columns)),
    )


def _merge_bucket(length: int, inbox: BucketPayloads) -> Batches:
    merged = merge_runs([read_run(payload) for payload in inbox["run"]])
    spans = [
        span
        for group in _group_by_core(merged, length)
        for span in _find_group_matches(group, length)
    ]
    yield collect_span_rows(np.array(spans, SPAN_DTYPE), inbox)


def _group_by_core(merged: Run, length: int) -> Iterator[list[tuple[int, Suffix]]]:
    """Yield groups of two or more consecutive suffixes with the same core."""
    group, core_length = [], _core_length(length)
    for entry in merged:
        if entry[0] < core_length:
            if len(group) > 1:
                yield group
            group = []
        group.append(entry)
    if len(group) > 1:
        yield group


def _find_group_matches(
    group: list[tuple[int, Suffix]], length: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the repeated span around each anchor in the group that has a match.

    Suffixes with a common prefix of ``depth`` bytes form an LCP interval. Two of them match if they
    also share ``length - depth`` preceding bytes. Once the interval is sorted by preceding bytes, each
    suffix's best match is adjacent to it. Nested intervals are then processed in the same way.
    """
    lcps, suffixes = zip(*group)
    left_contexts = [suffix.before for suffix in suffixes]
    left_extents = [0] * len(group)
    right_extents = [0] * len(group)
    intervals = [(0, len(group))]
    while intervals:
        low, high = intervals.pop()
        depth = min(lcps[low + 1 : high])
        min_left = max(length - depth, 0)
        candidates = [
            (left_contexts[i], i)
            for i in range(low, high)
            if len(left_contexts[i]) >= min_left
        ]
        for (context_i, i), (context_j, j) in pairwise(sorted(candidates)):
            if context_i[:min_left] == context_j[:min_left]:
                left_length = common_prefix(context_i, context_j, min_left)
                for k in (i, j):
                    left_extents[k], right_extents[k] = (
                        max(left_extents[k], left_length),
                        depth,
                    )
        boundaries = [low, *(i for i in range(low + 1, high) if lcps[i] == depth), high]
        intervals += [
            (start, end) for start, end in pairwise(boundaries) if end - start > 1
        ]
    for suffix, left_length, depth in zip(suffixes, left_extents, right_extents):
        if depth:
            yield suffix.id, suffix.text_hash, suffix.position - left_length, suffix.position + depth
