"""Read source feeds using their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from readerbase.operators.versions import get_latest_records
from readerbase.sources.schemas import Table

# A malformed feed fails the job; line-level quarantine applies only to landed exports.
_READ_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
        "escape": '"',
    },
}
FEED_FORMATS = tuple(_READ_OPTIONS)


@dataclass(frozen=True)
class Feeds:
    """A directory that holds each table as a file or subdirectory named ``<table>.<format>``."""

    spark: SparkSession
    folder: str
    format: str = "parquet"

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.{self.format}"

    def raw(self, table: Table) -> DataFrame:
        """Read the rows as delivered, including duplicates and superseded versions."""
        reader = self.spark.read.schema(table.ddl).options(**_READ_OPTIONS[self.format])
        return reader.format(self.format).load(self.path(table))

    def current(self, table: Table, *columns: str) -> DataFrame:
        """Return the latest record per primary key. Pass ``columns`` to shuffle only those."""
        return get_latest_records(self.raw(table), table, columns)
