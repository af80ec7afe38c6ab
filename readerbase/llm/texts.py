"""Utilities for running vectorised code over a text column in slices of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from readerbase.llm.arrays import (
    list_lengths,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

SLICE_BYTES = 2 << 20
# Keep Arrow batches small, since outputs such as token ids are several times the input size.
BATCH_BYTES = 8 << 20
WHITESPACE = b" \t\n\v\f\r"

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TextBuffer(NamedTuple):
    """Byte strings in one buffer: string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBuffer:
        """Build a buffer from a UTF-8 string or binary column. Nulls become empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if not len(column):
            return cls(b"", np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    @property
    def size(self) -> int:
        return len(self.offsets) - 1

    @property
    def codes(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def lower(self) -> TextBuffer:
        """Return a copy with ASCII letters lowercased and all other characters unchanged."""
        return TextBuffer(self.data.lower(), self.offsets)

    def among(self, values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``values``."""
        return np.frombuffer(
            self.data.translate(bytes(b in values for b in range(256))), bool
        )

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the string that contains each buffer position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def tally(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each string."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def without(
        self, text_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> TextBuffer:
        """Return a copy with the given disjoint spans removed from their strings."""
        keep_mask = np.ones(len(self.data), bool)
        keep_mask[concat_ranges(self.offsets[text_ids] + starts, ends - starts)] = False
        n_removed = np.bincount(text_ids, ends - starts, self.size).astype(np.int64)
        return TextBuffer(
            self.codes[keep_mask].tobytes(),
            self.offsets - lengths_to_offsets(n_removed),
        )

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), self.size, buffers)


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts. Text ``i`` starts at word ``offsets[i]``."""

    ids: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextBuffer, separators: bytes = WHITESPACE) -> Words:
        """Split the texts into words: maximal runs of bytes not in ``separators``."""
        in_word = ~texts.among(separators)
        continues_word = np.zeros(len(in_word) + 1, bool)
        np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        packed = TextBuffer(
            texts.data.translate(None, separators), lengths_to_offsets(ends - starts)
        )
        encoded = packed.to_arrow().dictionary_encode()
        offsets = np.searchsorted(starts, texts.offsets)
        return cls(
            encoded.indices.to_numpy(), encoded.dictionary, starts, ends, offsets
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        return lengths_to_segment_ids(self.counts)

    def window_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of the ``width``-word window starting at each word, and a mask of
        the complete windows. Windows are truncated at the end of their text."""
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        # Zero-pad between texts so that no window crosses into the next text.
        positions = np.arange(len(self.ids)) + self.owners * width
        size = len(self.ids) + len(self.offsets) * width
        padded = np.zeros(size + width, np.uint64)
        is_word = np.zeros(size + width, bool)
        padded[positions] = np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[
            self.ids
        ]
        is_word[positions] = True
        hashes = np.zeros(size, np.uint64)
        for step in range(width):
            hashes += padded[step : step + size]
            mix_hashes(hashes)
        return hashes[positions], is_word[positions + width - 1]


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values in place. The mix is bijective, so it adds no collisions."""
    hashes *= _ODD_MULTIPLIER
    hashes ^= hashes >> np.uint64(32)
    return hashes


def iter_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of about ``limit`` bytes or list elements, never splitting a row."""
    if pa.types.is_list(column.type):
        lengths = list_lengths(column)
    else:
        lengths = pc.binary_length(column).fill_null(0).to_numpy()
    split_points = (
        np.flatnonzero(np.diff(lengths_to_offsets(lengths)[:-1] // limit)) + 1
    )
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(column)])
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices holding about ``limit`` bytes of the ``text`` column."""
    return (
        batch[rows] for batch in batches for rows in iter_slices(batch["text"], limit)
    )


def add_computed_columns(
    df: DataFrame,
    compute: Callable[..., Mapping[str, np.ndarray | pa.Array]],
    ddl: str,
    *inputs: Column | str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns declared in ``ddl`` by applying ``compute`` to slices of ``inputs``.

    Only the input columns are sent to the Python worker, and the first one determines the slice
    boundaries. Sets the session's Arrow batch size to ``BATCH_BYTES`` if it is not configured.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    schema = StructType.fromDDL(ddl)
    fields = list(to_arrow_type(schema))

    def compute_batch(*columns: pa.Array) -> pa.Array:
        chunks = []
        for row_slice in iter_slices(columns[0], limit):
            outputs = compute(*(column[row_slice] for column in columns))
            values = [
                pa.array(outputs[field.name]).cast(field.type) for field in fields
            ]
            chunks.append(pa.StructArray.from_arrays(values, fields=fields))
        # Workers are reused across tasks and would otherwise retain their largest slice's memory.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(chunks)

    # Mark the UDF nondeterministic so the optimiser does not copy it into each filter on its result.
    compute_udf = arrow_udf(compute_batch, schema).asNondeterministic()
    result_col = temp_column_name()
    result_df = df.withColumn(result_col, compute_udf(*inputs))
    return result_df.withColumns(
        {name: col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def temp_column_name() -> str:
    """Return a unique column name that will not collide with input columns."""
    return f"_{uuid4().hex}"
