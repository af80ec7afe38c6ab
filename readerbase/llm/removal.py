"""Collect spans found across partitions and remove them from their documents."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from readerbase.llm.arrays import (
    SPANS_DDL,
    flatten_spans,
    merge_spans,
    run_start_mask,
    build_span_lists,
)
from readerbase.llm.documents import DOC_KEY, join_on_doc_key
from readerbase.llm.exchange import (
    BucketPayloads,
    hash_doc_keys,
    partition_by_hash,
    pack_records,
    unpack_records,
)
from readerbase.llm.texts import TextBuffer, add_computed_columns
from readerbase.operators.frames import aggregate

SPAN_DTYPE = np.dtype(
    [("id", "i8"), ("text_hash", "i8"), ("start", "i8"), ("end", "i8")]
)
SPAN_ROWS_DDL = "id bigint, text_hash bigint, start bigint, end bigint"


def partition_resolved_spans(spans: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    """Merge spans resolved on the map side and partition them by document key rather than content."""
    spans = _merge_span_records(spans)
    return partition_by_hash("settled", spans, hash_doc_keys(spans), num_buckets)


def collect_span_rows(
    bucket_spans: np.ndarray, payloads: BucketPayloads
) -> pa.RecordBatch:
    """Combine a bucket's spans with those resolved on the map side, as ``SPAN_ROWS_DDL`` rows."""
    spans = np.concatenate(
        [
            _merge_span_records(bucket_spans),
            unpack_records(SPAN_DTYPE, payloads["settled"]),
        ]
    )
    return pa.record_batch(
        {name: np.ascontiguousarray(spans[name]) for name in SPAN_DTYPE.names}
    )


def remove_spans(docs: DataFrame, spans: DataFrame, min_run: int = 1) -> DataFrame:
    """Merge each document's spans (``SPAN_ROWS_DDL``) and remove those of at least ``min_run`` bytes.

    Adds ``n_bytes``, ``n_removed``, ``n_spans``, the removed ``spans`` and the ``kept`` bytes.
    """
    spans_by_doc = aggregate(spans, *DOC_KEY, spans="collect_set(struct(start, end))")
    ddl = f"n_bytes bigint, n_removed bigint, n_spans bigint, spans {SPANS_DDL}, kept binary"
    return add_computed_columns(
        join_on_doc_key(docs, spans_by_doc),
        partial(_remove_spans_batch, min_run),
        ddl,
        "text",
        "spans",
    )


def _remove_spans_batch(
    min_run: int, column: pa.Array, spans: pa.Array
) -> dict[str, np.ndarray | pa.Array]:
    texts = TextBuffer.of(column)
    doc_indices, starts, ends = merge_spans(*flatten_spans(spans))
    is_long_enough = ends - starts >= min_run
    doc_indices = doc_indices[is_long_enough]
    starts = starts[is_long_enough]
    ends = ends[is_long_enough]
    return {
        "n_bytes": np.diff(texts.offsets),
        "n_removed": np.bincount(doc_indices, ends - starts, texts.size),
        "n_spans": np.bincount(doc_indices, minlength=texts.size),
        "spans": build_span_lists(doc_indices, starts, ends, texts.size),
        "kept": texts.without(doc_indices, starts, ends).to_arrow(),
    }


def _merge_span_records(spans: np.ndarray) -> np.ndarray:
    spans = spans.take(np.lexsort([spans["text_hash"], spans["id"]]))
    is_doc_start = run_start_mask(spans["id"], spans["text_hash"])
    doc_indices, starts, ends = merge_spans(
        np.cumsum(is_doc_start) - 1, spans["start"], spans["end"]
    )
    return pack_records(
        SPAN_DTYPE,
        spans["id"][is_doc_start][doc_indices],
        spans["text_hash"][is_doc_start][doc_indices],
        starts,
        ends,
    )
