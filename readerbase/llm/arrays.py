"""Utilities for ragged arrays and spans stored as flat NumPy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SPANS_DDL = "array<struct<start: bigint, end: bigint>>"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of rows equal in all ``columns``."""
    is_first = np.zeros(len(columns[0]), bool)
    is_first[:1] = True
    for column in columns:
        is_first[1:] |= column[1:] != column[:-1]
    return is_first


def merge_spans(
    segment_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans per segment, sorted by segment ID and start."""
    shift = segment_ids.astype(np.int64) * (int(ends.max(initial=0)) + 1)
    order = np.argsort(starts + shift)
    segment_ids = segment_ids[order]
    starts = starts[order]
    shift = shift[order]
    max_end = np.maximum.accumulate(ends[order] + shift)
    is_first = np.ones(len(order), bool)
    is_first[1:] = (starts + shift)[1:] > max_end[:-1]
    return (
        segment_ids[is_first],
        starts[is_first],
        (max_end - shift)[np.roll(is_first, -1)],
    )


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def group_by_segment(
    segment_ids: np.ndarray, num_segments: int, values: np.ndarray | pa.Array
) -> pa.Array:
    """Group ``values`` into one list per segment. The input must be sorted by segment ID."""
    return list_array(np.searchsorted(segment_ids, np.arange(num_segments + 1)), values)


def build_span_lists(
    segment_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, num_segments: int
) -> pa.Array:
    """Build a ``SPANS_DDL`` column from spans sorted by segment ID."""
    bounds = [starts.astype(np.int64), ends.astype(np.int64)]
    return group_by_segment(
        segment_ids, num_segments, pa.StructArray.from_arrays(bounds, ["start", "end"])
    )


def flatten_spans(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a ``SPANS_DDL`` column to segment IDs, starts and ends. Null lists count as empty."""
    spans = lists.flatten()
    segment_ids = lengths_to_segment_ids(list_lengths(lists))
    return segment_ids, spans.field("start").to_numpy(), spans.field("end").to_numpy()


def list_lengths(lists: pa.Array) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


def sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each window of ``width`` values, using O(log width) passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def repeated(values: np.ndarray) -> np.ndarray:
    """Return the indices of all values that occur more than once, grouped by value."""
    order = np.argsort(values)
    is_first = run_start_mask(values[order])
    return order[~(is_first & np.roll(is_first, -1))]
