"""Streaming file source for a landing directory."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from readerbase.functions import first_match, literal
from readerbase.jobs.events import STREAM_GENERATION
from readerbase.session import run_concurrently
from readerbase.sources.files import HadoopStorage
from readerbase.sources.parquet import COMPRESSION_OPTIONS
from readerbase.sources.schemas import Table
from readerbase.sources.warehouse import Warehouse

# Sentinel ID for the empty batch that creates a table before any file has arrived.
_NO_BATCH_ID = -1


@dataclass(frozen=True)
class FileStream:
    """Streams Parquet files from ``folder`` into ``warehouse``.

    By default, a job processes the available files and returns. With a ``poll`` interval such as
    "1 minute", it runs continuously. Jobs resume from checkpoints stored in the tenant's directory.
    """

    warehouse: Warehouse
    folder: str
    files_per_batch: int = 10_000
    poll: str | None = None

    @property
    def history_ends(self) -> datetime | None:
        """The latest load time of the backfill data, or None if there is none."""
        return None

    def read(self, table: Table) -> DataFrame:
        reader = self.warehouse.spark.readStream.schema(table.ddl)
        reader = reader.options(
            maxFilesPerTrigger=self.files_per_batch, recursiveFileLookup=True
        )
        return reader.parquet(self.folder)

    def maintain(
        self, name: str, df: DataFrame, handler: Callable[[DataFrame], None]
    ) -> DataFrame:
        """Write each micro-batch of ``df`` to table ``name`` via ``handler`` and return the table.

        Each micro-batch's writes are committed atomically. A failure between the commit and the
        checkpoint replays the batch, so ``handler`` must be idempotent.
        """

        def commit_batch(batch: DataFrame, _batch_id: int) -> None:
            with self.warehouse.atomic():
                handler(batch)

        return self._run(name, df, commit_batch, self._progress(name))

    def accumulate(
        self, name: str, df: DataFrame, handler: Callable[[DataFrame], None]
    ) -> DataFrame:
        """Like ``maintain``, for stateful queries: ``handler`` applies each batch exactly once.

        The batch ID is committed with its writes, so a replayed batch only restores state.
        """

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            with self.warehouse.atomic():
                # State only advances if the batch is fully evaluated, and must advance only once.
                staged_df = self.warehouse.stage(batch)
                if batch_id != self.last_batch(name):
                    handler(staged_df)
                    self.warehouse.set_note(self._stateful_progress(name), batch_id)

        return self._run(name, df, commit_batch, self._stateful_progress(name))

    def last_batch(self, name: str) -> int | None:
        """Return the last batch ID committed by ``accumulate``, or None for a new stream."""
        return self.warehouse.note(self._stateful_progress(name))

    def state(self, name: str, operator: str) -> DataFrame | None:
        """Read the state of ``operator`` in a stopped stream; None before the first batch."""
        spark = self.warehouse.spark
        checkpoint = f"{self.warehouse.home}/{self._stateful_progress(name)}"
        if self.last_batch(name) in (None, _NO_BATCH_ID):
            return None
        metadata_df = spark.read.load(checkpoint, "state-metadata")
        operator_id = (
            metadata_df.filter(f"operatorName = {literal(operator)}").first().operatorId
        )
        return spark.read.load(checkpoint, "statestore", operatorId=operator_id).select(
            "value.*"
        )

    def _progress(self, name: str) -> str:
        return f"streams/{self.warehouse.note(STREAM_GENERATION) or 0}/{name}"

    def _stateful_progress(self, name: str) -> str:
        """Return a separate checkpoint path for stateful queries, which must process every file."""
        return f"{self._progress(name)}-stateful"

    def _run(
        self,
        name: str,
        df: DataFrame,
        commit_batch: Callable[[DataFrame, int], None],
        checkpoint: str,
    ) -> DataFrame:
        trigger = {"processingTime": self.poll} if self.poll else {"availableNow": True}
        writer = (
            df.writeStream.outputMode("append")
            .foreachBatch(commit_batch)
            .trigger(**trigger)
        )
        query = writer.start(checkpointLocation=f"{self.warehouse.home}/{checkpoint}")
        try:
            self._follow(query)
        finally:
            query.stop()
        if not self.warehouse.has(name):
            commit_batch(
                self.warehouse.spark.createDataFrame([], df.schema), _NO_BATCH_ID
            )
        return self.warehouse.read(name)

    def _follow(self, query: StreamingQuery) -> None:
        query.awaitTermination()


@dataclass(frozen=True, kw_only=True)
class BackfillStream(FileStream):
    """Backfills a streaming job from a historical ``feed``, then stops.

    The feed is split by load time into ``waves`` chunks and replayed oldest first. A ``FileStream``
    on the same directory resumes where the backfill ended.
    """

    feed: DataFrame
    waves: int = 3
    poll: str = "0 seconds"

    @property
    def history_ends(self) -> datetime | None:
        return self._load_times[1]

    @cached_property
    def _load_times(self) -> tuple[datetime | None, datetime | None]:
        return self.feed.selectExpr("min(created_at)", "max(created_at)").first()

    def read(self, table: Table) -> DataFrame:
        HadoopStorage(self.warehouse.spark, self.folder).make_folder(self.folder)
        return super().read(table)

    def _follow(self, query: StreamingQuery) -> None:
        # Stage the chunks in an underscore-prefixed directory, which the file source ignores.
        name = f"backfill-{uuid4().hex}"
        chunk_expr = self._wave()

        def write_chunk(chunk: int) -> None:
            """Write one chunk with its own scan, since a partitioned write would sort the feed."""
            if not (df := self.feed.filter(f"{chunk_expr} = {chunk}")).isEmpty():
                df.write.options(**COMPRESSION_OPTIONS).parquet(
                    f"{self.folder}/_{name}/wave={chunk}"
                )

        run_concurrently(self.warehouse.spark, write_chunk, range(self.waves))
        storage = HadoopStorage(self.warehouse.spark, self.folder)
        for chunk in range(self.waves):
            if storage.exists(staging_path := f"{self.folder}/_{name}/wave={chunk}"):
                storage.move(staging_path, f"{self.folder}/{name}-{chunk}")
                query.processAllAvailable()

    def _wave(self) -> str:
        """Return a SQL expression that assigns each row to an equal-width load time chunk."""
        start, end = self._load_times
        if start is None:
            return "0"
        bounds = [
            start + (end - start) * chunk / self.waves for chunk in range(1, self.waves)
        ]
        cases = [
            (f"created_at < {literal(bound)}", chunk)
            for chunk, bound in enumerate(bounds)
        ]
        return first_match(cases, self.waves - 1)
