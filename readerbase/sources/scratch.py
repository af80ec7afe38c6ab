"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="readerbase-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage, preserving partitioning and row order."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, for column pruning and accurate size estimates."""
    return ScratchSpace().keep(df)


class ScratchSpace:
    """Context manager that materializes intermediate results and deletes them on exit."""

    def __init__(self, **write_options: str) -> None:
        self._write_options = write_options
        self._made: list[tuple[SparkSession, str]] = []

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to Parquet. The result must not be used after the ``with`` block."""
        spark = df.sparkSession
        scratch_dir = new_scratch_path(spark, "stage")
        df.write.options(**self._write_options).parquet(scratch_dir)
        self._made.append((spark, scratch_dir))
        return spark.read.schema(df.schema).parquet(scratch_dir)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        while self._made:
            spark, scratch_dir = self._made.pop()
            path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(scratch_dir)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
