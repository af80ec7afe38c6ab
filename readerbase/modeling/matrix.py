"""The scaled feature matrix, stored as cached blocks for iterative algorithms."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from readerbase.modeling.geometry import squared_norms, to_matrix
from readerbase.modeling.scaling import FEATURE_VECTOR_EXPR, Scaler
from readerbase.operators.frames import aggregate, project
from readerbase.sources.scratch import checkpoint

# Maximum partial results collected to the driver per pass; more are first merged on the executors.
MAX_COLLECTED_PARTS = 32

Arrays = list[np.ndarray]


class Block(NamedTuple):
    """Distinct z-score vectors, each with its reader count and a pseudorandom 64-bit sampling key."""

    points: np.ndarray
    users: np.ndarray
    tickets: np.ndarray


class ClusterTotals(NamedTuple):
    """Per-cluster sufficient statistics: reader count, sum of squared norms and vector sum."""

    users: np.ndarray
    squares: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, table: np.ndarray) -> ClusterTotals:
        """Unpack the array returned by ``tally`` into named fields."""
        return cls(table[:, 0], table[:, 1], table[:, 2:])

    @property
    def means(self) -> np.ndarray:
        """The cluster means; zeros for an empty cluster."""
        return self.sums / np.maximum(self.users, 1)[:, None]

    @property
    def costs(self) -> np.ndarray:
        """Each cluster's sum of squared distances to its mean."""
        return np.maximum(self.squares - self.users * squared_norms(self.means), 0)


def tally(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray, clusters: int
) -> np.ndarray:
    """Compute ``ClusterTotals`` as one array with a row per cluster, summable across blocks."""
    membership = np.zeros((clusters, len(points)))
    membership[labels, np.arange(len(points))] = weights
    return np.column_stack(
        [
            membership.sum(axis=1),
            membership @ squared_norms(points),
            membership @ points,
        ]
    )


class DistributedMatrix:
    """A feature matrix split into blocks and cached on the executors."""

    def __init__(self, blocks: DataFrame) -> None:
        self._blocks = blocks
        self._partitions = blocks.rdd.getNumPartitions()

    def fold(
        self, map_fn: Callable[[Block], Arrays], merge_fn: Callable = np.add
    ) -> Arrays:
        """Apply ``map_fn`` to each block in one pass and reduce array by array with ``merge_fn``.

        Results are merged in partition order, so floating-point sums are deterministic. An empty
        matrix returns an empty list.
        """

        def merge_partials(partials: Iterable[Arrays]) -> Arrays:
            return reduce(
                lambda acc, x: [*map(merge_fn, acc, x)] if acc and x else acc or x,
                partials,
                [],
            )

        def reduce_partitions(df: DataFrame, transform: Callable) -> DataFrame:
            def reduce_batches(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                payloads = (
                    value.as_buffer() for batch in batches for value in batch["payload"]
                )
                yield _serialize_arrays(
                    merge_partials(
                        transform(pickle.loads(payload)) for payload in payloads
                    )
                )

            return df.mapInArrow(reduce_batches, self._blocks.schema)

        partials_df = reduce_partitions(
            self._blocks, lambda arrays: map_fn(Block(*arrays))
        )
        if self._partitions > MAX_COLLECTED_PARTS:
            indexed_df = project(partials_df, "payload", task="spark_partition_id()")
            repartitioned_df = indexed_df.repartition(MAX_COLLECTED_PARTS, "task")
            partials_df = reduce_partitions(
                repartitioned_df.sortWithinPartitions("task"), list
            )
        return merge_partials(
            pickle.loads(row.payload) for row in partials_df.collect()
        )


@contextmanager
def feature_matrix(readers: DataFrame, scaler: Scaler) -> Iterator[DistributedMatrix]:
    """Yield the readers' z-score matrix, cached until the context exits.

    Identical feature vectors are deduplicated into one weighted row, which avoids task skew and
    keeps those readers in the same cluster. If an executor is lost, its blocks are reloaded from
    the checkpoint.
    """
    vectors_df = aggregate(
        readers,
        f"{FEATURE_VECTOR_EXPR} AS vector",
        users="count(*)",
        ticket="min(xxhash64(user_id))",
    )

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            user_counts = batch["users"].to_numpy()
            sampling_keys = batch["ticket"].to_numpy()
            points = scaler.scale(to_matrix(batch["vector"]))
            yield _serialize_arrays(
                [points, user_counts.astype(float), sampling_keys.view(np.uint64)]
            )

    blocks_df = checkpoint(
        vectors_df.sortWithinPartitions("ticket").mapInArrow(
            build_blocks, "payload binary"
        )
    )
    try:
        yield DistributedMatrix(blocks_df.persist())
    finally:
        blocks_df.unpersist()


def _serialize_arrays(arrays: Arrays) -> pa.RecordBatch:
    return pa.record_batch({"payload": [pickle.dumps(arrays)]})
