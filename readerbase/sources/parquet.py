"""Write partitioned Parquet folders, read them as tables and register them in the Spark catalog."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from readerbase.functions import literal
from readerbase.operators.frames import assign
from readerbase.sources.files import HadoopStorage
from readerbase.sources.layout import BLOOM_FILTER_COLUMNS, KeyBucketLayout, Layout

# Use zstd because IDs make up most of every table and compress poorly with Snappy.
COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


class ParquetTable(NamedTuple):
    """A table stored in ``folders`` under ``root``, with partition discovery and pruning."""

    root: str
    folders: tuple[str, ...]
    types: tuple[tuple[str, str], ...]
    layout: Layout | None

    @property
    def columns(self) -> list[str]:
        return [f"`{name}`" for name, _ in self.types]

    @property
    def revision(self) -> str:
        """A hash of the folder names and schema. Folders are immutable, so it identifies the data."""
        return hashlib.sha256(repr((self.folders, self.types)).encode()).hexdigest()[
            :16
        ]

    def scan(self, spark: SparkSession) -> DataFrame:
        """Read all rows, including partition columns.

        Bucketed tables are read through the catalog, Spark's only source of bucketing metadata.
        """
        reader = spark.read.schema(self._schema())
        if not self.folders:
            return reader.parquet()
        if not isinstance(self.layout, KeyBucketLayout):
            paths = (f"{self.root}/{folder}" for folder in self.folders)
            return reader.option("basePath", self.root).parquet(*paths)
        with _temp_table_name(spark) as name:
            self.declare(spark, name)
            return spark.table(name)

    def declare(self, spark: SparkSession, name: str) -> None:
        """Register the folders as an external table in the Spark catalog."""
        location = f"{self.root}/{{{','.join(self.folders)}}}"
        bucket_spec = ""
        if not self.folders:
            location = f"{self.root}/empty"
            HadoopStorage(spark, location).make_folder(location)
        if isinstance(self.layout, KeyBucketLayout):
            key = ", ".join(self.layout.key)
            bucket_spec = f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.layout.buckets} BUCKETS"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({self._schema()}) USING parquet"
            f" OPTIONS (basePath {literal(self.root)}) {bucket_spec} LOCATION {literal(location)}"
        )

    def _schema(self) -> str:
        types = dict(self.types) | {"write_id": "string"}
        if self.layout:
            types[self.layout.column] = self.layout.column_type
        return ", ".join(f"`{name}` {dtype}" for name, dtype in types.items())


def write_parquet(df: DataFrame, path: str, layout: Layout | None) -> None:
    """Write ``df`` to a new Parquet folder without a shuffle.

    Files are sorted and include bloom filters, so point lookups by user or device can skip
    non-matching row groups.
    """
    key = layout.key if isinstance(layout, KeyBucketLayout) else ()
    bloom_cols = [
        name for name in BLOOM_FILTER_COLUMNS if name in df.columns and (name,) != key
    ]
    # Parquet keeps the smallest of ten candidate filters (up to 1 MB) that fits the row group.
    options = COMPRESSION_OPTIONS | {"parquet.bloom.filter.adaptive.enabled": True}
    for name in bloom_cols:
        options[f"parquet.bloom.filter.enabled#{name}"] = True
        options[f"parquet.bloom.filter.candidates.number#{name}"] = 10
    partition_exprs = {layout.column: layout.value} if layout else {}
    df = assign(df, **partition_exprs)
    if not key and (sort_cols := [*partition_exprs, *bloom_cols]):
        df = df.sortWithinPartitions(*sort_cols)
    writer = df.write.options(**options).partitionBy(*partition_exprs)
    if not key:
        writer.parquet(path)
        return
    with _temp_table_name(df.sparkSession) as name:
        writer.bucketBy(layout.buckets, *key).sortBy(*key).saveAsTable(
            name, "parquet", path=path
        )


def claim_namespace(spark: SparkSession, namespace: str, root: str) -> None:
    """Create the databases used by ``register``, raising if they belong to another ``root``."""
    for database in (namespace, _get_files_database(namespace)):
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` COMMENT {literal(root)}"
            f" LOCATION {literal(f'{root}/databases/{database}')}"
        )
        if spark.catalog.getDatabase(f"`{database}`").description != root:
            raise ValueError(f"the database {database!r} does not belong to {root}")


def register(
    spark: SparkSession, namespace: str, tables: Mapping[str, ParquetTable]
) -> None:
    """Expose each table as the view ``namespace.name`` to all sessions that share the catalog.

    A view selects only the table's data columns. It is atomically repointed to the new revision's
    external table, so queries always see a single revision and no refresh is needed.
    """
    files_db = _get_files_database(namespace)
    views, external_tables = (
        {row.tableName for row in spark.sql(f"SHOW TABLES IN `{database}`").collect()}
        for database in (namespace, files_db)
    )
    for name, table in tables.items():
        current_table = f"{name}_{table.revision}"
        revisions = {
            other for other in external_tables if other.rpartition("_")[0] == name
        }
        if name in views and revisions == {current_table}:
            continue
        table.declare(spark, f"`{files_db}`.{current_table}")
        view_query = (
            f"SELECT {', '.join(table.columns)} FROM `{files_db}`.{current_table}"
        )
        spark.sql(f"CREATE OR REPLACE VIEW `{namespace}`.{name} AS {view_query}")
        for stale_table in revisions - {current_table}:
            spark.sql(f"DROP TABLE `{files_db}`.{stale_table}")


def _get_files_database(namespace: str) -> str:
    return f"{namespace}__files"


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a name for an external table, dropped on exit. Its files and DataFrames stay valid."""
    name = f"readerbase_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
