"""Shuffle large numbers of small records as packed binary messages.

A corpus has hundreds of shingles, chunks or suffixes per document. Shuffling each as its own row
would cost several times its size, so a task packs its records for each bucket into a single row.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from readerbase.llm.documents import DOC_KEY
from readerbase.llm.texts import mix_hashes, slice_batches
from readerbase.sources.scratch import ScratchSpace

# Bytes of text per mapper call. A key that repeats within a chunk is emitted only once.
MAP_CHUNK_BYTES = 16 << 20

Batches = Iterator[pa.RecordBatch]
BucketPayloads = Mapping[str, list[bytes]]

_MESSAGE_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "kind": pa.string(), "payload": pa.binary()}
)
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def bucket_count(spark: SparkSession, total_size: int, bucket_size: int) -> int:
    """Return enough buckets to bound their size, and at least the session's shuffle partitions."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        total_size // bucket_size + 1,
    )


def map_reduce(
    docs: DataFrame,
    mapper: Callable[[Batches], Batches],
    reducer: Callable[[BucketPayloads], Batches],
    num_buckets: int,
    output_ddl: str,
) -> DataFrame:
    """Map each chunk of ``docs`` to messages, shuffle them, and reduce each bucket to rows.

    Partitions are sorted first so that a retried task emits the same messages.
    """

    def map_partition(batches: Batches) -> Batches:
        for _, chunk in groupby(
            _assign_map_chunks(slice_batches(batches)), lambda pair: pair[0]
        ):
            yield from mapper(batch for _, batch in chunk)

    def reduce_bucket(batches: Batches) -> Batches:
        payloads_by_kind = defaultdict(list)
        for batch in batches:
            for kind, payload in zip(
                batch["kind"].to_pylist(), batch["payload"].to_pylist()
            ):
                payloads_by_kind[kind].append(payload)
        if payloads_by_kind:
            yield from reducer(payloads_by_kind)

    sorted_docs = docs.sortWithinPartitions(*DOC_KEY)
    messages = sorted_docs.mapInArrow(
        map_partition, "bucket int, kind string, payload binary"
    )
    return messages.repartitionById(num_buckets, "bucket").mapInArrow(
        reduce_bucket, output_ddl
    )


def build_messages(kind: str, payloads: Mapping[int, bytes]) -> pa.RecordBatch:
    """Build one message for each bucket in ``payloads``."""
    return pa.record_batch(
        [[*payloads], [kind] * len(payloads), [*payloads.values()]], _MESSAGE_SCHEMA
    )


def partition_by_hash(
    kind: str, records: np.ndarray, hashes: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Hash-partition ``records`` into one message per non-empty bucket."""
    bucket_ids = (hashes % num_buckets).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    used_buckets, starts = np.unique(bucket_ids[order], return_index=True)
    parts = np.split(records.take(order), starts[1:])
    return build_messages(
        kind,
        {bucket: part.tobytes() for bucket, part in zip(used_buckets.tolist(), parts)},
    )


def hash_doc_keys(records: np.ndarray) -> np.ndarray:
    """Hash the ``DOC_KEY`` fields of each record for partitioning."""
    return mix_hashes((records["id"] ^ records["text_hash"]).view(np.uint64))


def pack_records(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    """Build a structured array of ``dtype`` from one array per field."""
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def unpack_records(dtype: np.dtype, payloads: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(payloads), dtype)


def get_doc_keys(batch: pa.RecordBatch, rows: np.ndarray | slice) -> list[np.ndarray]:
    """Return the ``DOC_KEY`` columns for the given rows of a batch."""
    return [batch[name].to_numpy()[rows] for name in DOC_KEY]


def settle(rows: DataFrame, scratch: ScratchSpace | None = None) -> DataFrame:
    """Materialize ``rows`` to shared storage and let Spark clean up the upstream shuffle files.

    If ``scratch`` is given, the result is valid only for the lifetime of that scratch space.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return (scratch or ScratchSpace()).keep(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _assign_map_chunks(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    bytes_seen = 0
    for batch in batches:
        yield bytes_seen // MAP_CHUNK_BYTES, batch
        bytes_seen += batch.nbytes
