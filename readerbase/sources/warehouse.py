"""Per-tenant Parquet tables with atomic commits.

Every write goes to a new directory and becomes visible only once a new catalog file references it.
A job that fails midway therefore leaves the previous tables readable, and multiple tables can be
committed together with the metadata that tracks job progress. Data files are never overwritten or
deleted. Each tenant supports one writer at a time; a writer that detects a concurrent commit fails
instead of overwriting it.

    <root>/<tenant>/catalog/00000007.json
    <root>/<tenant>/data/write_id=<id>-<table>/[<partition>=<value>/]part-*.parquet

A table consists of exactly the rows in its directories. Merges, erasures and compaction are Spark
jobs that write new directories; see ``jobs.merges``.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from functools import lru_cache, partial
from threading import Lock
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from readerbase.operators.frames import project, union_all
from readerbase.sources.files import HadoopStorage
from readerbase.sources.layout import (
    DATE_LAYOUTS,
    PARTITION_KEYS,
    KeyBucketLayout,
    Layout,
)
from readerbase.sources.parquet import (
    COMPRESSION_OPTIONS,
    ParquetTable,
    claim_namespace,
    register,
    write_parquet,
)
from readerbase.sources.schemas import Table
from readerbase.sources.scratch import ScratchSpace, new_scratch_path

DEFAULT_TENANT = "public"
# Metadata key for the list of tables exposed to Spark SQL and their namespace.
SQL_NAMES = "sql_names"
# Scan up to this many event directories separately, so an append does not trigger relisting them.
MAX_SEPARATE_SCANS = 8

CatalogEntry = dict[str, Any]


class AppendResult(NamedTuple):
    """The number of appended rows and a callable that reads back only those rows."""

    row_count: int
    read: Callable[[], DataFrame]


class Warehouse:
    """Manages one tenant's tables under ``root``, isolated from other tenants' directories.

    A new tenant's keyed tables use ``key_partitions`` partitions (default: one per cluster core),
    and that count stays fixed. Date-partitioned rows are written without repartitioning; see
    ``Extent.gather``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tenant: str = DEFAULT_TENANT,
        key_partitions: int | None = None,
    ) -> None:
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", tenant):
            raise ValueError(f"not a valid tenant name: {tenant!r}")
        self.spark = spark
        self.tenant = tenant
        self.home = f"{root.rstrip('/')}/{tenant}"
        self._data = f"{self.home}/data"
        self._first_key_partitions = (
            key_partitions or spark.sparkContext.defaultParallelism
        )
        self._storage = HadoopStorage(spark, self.home)
        self._scratch = ScratchSpace(**COMPRESSION_OPTIONS)
        self._draft: dict[str, Any] | None = None
        self._editing = Lock()
        # Directories are immutable, so Spark only needs to list them once.
        self._scan = lru_cache(maxsize=64)(partial(ParquetTable.scan, spark=spark))

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch space, to run jobs without tenant impact."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    @contextmanager
    def atomic(self) -> Iterator[None]:
        """Commit all writes in the block atomically, or none if the block raises.

        Reads in the block see its uncommitted writes. Blocks can be nested, and threads started in
        a block may write to different tables or partitions. SQL table registrations are refreshed
        immediately after the commit.
        """
        if self._draft is not None:
            yield
            return
        self._draft = self._catalog()
        self._draft["version"] += 1
        try:
            with self._scratch:
                yield
                self._publish()
        finally:
            self._draft = None

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize an intermediate result, valid until the ``atomic`` block exits."""
        return self._scratch.keep(df)

    @property
    def key_partitions(self) -> int:
        return self._catalog()["key_partitions"]

    def layout(self, table: str) -> Layout | None:
        key = PARTITION_KEYS.get(table)
        return (
            KeyBucketLayout(key, self.key_partitions)
            if key
            else DATE_LAYOUTS.get(table)
        )

    def tables(self) -> list[str]:
        return sorted(self._catalog()["tables"])

    def has(self, table: str) -> bool:
        return table in self._catalog()["tables"]

    def columns(self, table: str) -> list[str]:
        return list(self._entry(table)["types"])

    def folders(self, table: str) -> list[str]:
        """Return the directories that contain the table's current data files."""
        paths = self._entry(table)["folders"]
        if self.layout(table):
            paths = [
                path for folder in paths for path in self._by_partition(folder).values()
            ]
        return [f"{self._data}/{folder}" for folder in paths]

    def revision(self, table: str) -> str:
        """Return a token that changes whenever the table does; empty if the table is missing."""
        return (
            self._files(table, self._entry(table)).revision if self.has(table) else ""
        )

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table's current snapshot, optionally with a filter covering ``partitions``.

        Later writes do not affect the returned DataFrame.
        """
        return self._rows(table, self._entry(table), partitions)

    def find(
        self, table: str, partitions: Collection[str] | None = None
    ) -> DataFrame | None:
        """Like ``read``, but return None if the table does not exist."""
        return self.read(table, partitions) if self.has(table) else None

    def note(self, name: str) -> Any:
        """Return the metadata value saved by ``set_note``, or None if unset."""
        return self._catalog()["notes"].get(name)

    def set_note(self, name: str, value: Any) -> None:
        """Save a small JSON metadata value, such as a high-water mark or a completed step."""
        with self.atomic():
            self._draft["notes"][name] = value

    def create(self, table: Table) -> None:
        """Create an empty table with its declared schema if it does not exist."""
        with self.atomic():
            types = {field.name: field.type for field in table.fields}
            self._draft["tables"].setdefault(
                table.name, {"folders": [], "types": types}
            )

    def replace(
        self, table: str, df: DataFrame, audit: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the entire table with ``df`` and return the rows read back from storage.

        The ``audit`` columns describe this write: they are returned, but not added to the table.
        """
        with self.atomic():
            entry = self._write(table, self._by_key(table, df))
            self.drop(table)
            self._add(table, entry, audit)
        return self._rows(table, entry)

    def append(
        self, table: str, df: DataFrame, extra_tables: Sequence[str] = ()
    ) -> AppendResult:
        """Append rows without rewriting existing data. ``extra_tables`` share the new files."""
        with self.atomic():
            metrics, df = Observation(), self._by_key(table, self._typed_for(table, df))
            entry = self._write(table, df.observe(metrics, expr("count(*) AS rows")))
            if not metrics.get["rows"]:
                entry["folders"] = []
            for name in (table, *extra_tables):
                self._require_layout(name, table)
                self._add(name, entry)
        return AppendResult(metrics.get["rows"], partial(self._rows, table, entry))

    def overwrite(
        self,
        table: str,
        df: DataFrame,
        partitions: Collection[str],
        audit: Sequence[str] = (),
    ) -> Callable[[], DataFrame]:
        """Overwrite ``partitions`` with ``df`` and return a callable that reads the rows back."""
        with self.atomic():
            entry = self._write(table, self._typed_for(table, df, audit))
            written = self._by_partition(entry["folders"][0])
            if unexpected := written.keys() - set(partitions):
                raise ValueError(
                    f"rows for {table!r} lie in other partitions: {sorted(unexpected)}"
                )
            self._add(
                table, entry if written else entry | {"folders": []}, audit, partitions
            )
        return partial(self._rows, table, entry)

    def snapshot(self, table: str, name: str) -> None:
        """Create a zero-copy snapshot of the table under another name."""
        self._require_layout(name, table)
        with self.atomic():
            self._draft["tables"][name] = self._entry(table)

    def drop(self, table: str) -> None:
        """Remove the table from the catalog if it exists."""
        with self.atomic():
            self._draft["tables"].pop(table, None)

    def register(self) -> str | None:
        """Refresh a provisioned tenant's SQL table registrations and return their namespace.

        Runs on every commit. Call it explicitly in sessions with a non-persistent Spark catalog.
        """
        if not (sql_config := self.note(SQL_NAMES)):
            return None
        claim_namespace(self.spark, sql_config["namespace"], self.home)
        tables = {
            table: self._files(table, self._entry(table))
            for table in sql_config["tables"]
        }
        register(self.spark, sql_config["namespace"], tables)
        return sql_config["namespace"]

    def superseded_folders(self) -> list[str]:
        """Return directories no current table references, for the retention policy to purge.

        Excludes directories from writes that may still be in progress.
        """
        catalog = self._catalog()
        used = {
            folder
            for entry in catalog["tables"].values()
            for folder in entry["folders"]
        }
        partly_used = {folder.partition("/")[0] for folder in used}
        pending_prefix, unused = f"write_id={catalog['version'] + 1:08d}", []
        for write in self._storage.names(f"{self._data}/write_id=*"):
            if write < pending_prefix and write not in used:
                unused += (
                    self._by_partition(write).values()
                    if write in partly_used
                    else [write]
                )
        return [f"{self._data}/{folder}" for folder in unused if folder not in used]

    def _catalog(self) -> dict[str, Any]:
        if self._draft is not None:
            return self._draft
        if latest_path := self._storage.last(f"{self.home}/catalog/*.json"):
            return json.loads(self._storage.read_text(latest_path))
        return dict(
            version=0, key_partitions=self._first_key_partitions, tables={}, notes={}
        )

    def _publish(self) -> None:
        # A namespace conflict must fail the transaction before anything is committed.
        if sql_config := self.note(SQL_NAMES):
            claim_namespace(self.spark, sql_config["namespace"], self.home)
        path = f"{self.home}/catalog/{self._draft['version']:08d}.json"
        self._storage.create_text(path, json.dumps(self._draft))
        self.register()

    def _entry(self, table: str) -> CatalogEntry:
        entry = self._catalog()["tables"].get(table)
        if entry is None:
            raise LookupError(f"tenant {self.tenant!r} has no table {table!r}")
        return entry

    def _write(self, table: str, df: DataFrame) -> CatalogEntry:
        folder = f"write_id={self._draft['version']:08d}-{uuid4().hex[:12]}-{table}"
        write_parquet(df, f"{self._data}/{folder}", self.layout(table))
        return {"folders": [folder], "types": dict(df.dtypes)}

    def _add(
        self,
        table: str,
        entry: CatalogEntry,
        audit: Sequence[str] = (),
        overwritten: Collection[str] = (),
    ) -> None:
        """Add a write to the table's catalog entry, replacing the ``overwritten`` partitions."""
        types = {
            name: dtype for name, dtype in entry["types"].items() if name not in audit
        }
        with self._editing:
            existing, retained = (
                self._draft["tables"].get(table, {"folders": [], "types": types}),
                [],
            )
            for folder in existing["folders"]:
                subdirs = self._by_partition(folder) if overwritten else {}
                remaining = [
                    path for name, path in subdirs.items() if name not in overwritten
                ]
                retained += [folder] if len(remaining) == len(subdirs) else remaining
            self._draft["tables"][table] = existing | {
                "folders": retained + entry["folders"]
            }

    def _by_partition(self, folder: str) -> dict[str, str]:
        """Map partition values to paths, for a write directory or a single partition directory."""
        paths = [folder]
        if "/" not in folder:
            names = self._storage.names(f"{self._data}/{folder}/*=*")
            paths = [f"{folder}/{name}" for name in names]
        return {path.rpartition("=")[2]: path for path in paths}

    def _files(self, table: str, entry: CatalogEntry) -> ParquetTable:
        folders = tuple(entry["folders"])
        types = tuple(entry["types"].items())
        return ParquetTable(self._data, folders, types, self.layout(table))

    def _rows(
        self, table: str, entry: CatalogEntry, partitions: Collection[str] | None = None
    ) -> DataFrame:
        files = self._files(table, entry)
        scan_targets = [files]
        if (
            partitions
            and table in DATE_LAYOUTS
            and 1 < len(files.folders) <= MAX_SEPARATE_SCANS
        ):
            scan_targets = [
                files._replace(folders=(folder,)) for folder in files.folders
            ]
        df = union_all(map(self._scan, scan_targets))
        if partitions is not None:
            df = df.filter(files.layout.covering(partitions))
        return df.selectExpr(*files.columns)

    def _by_key(self, table: str, df: DataFrame) -> DataFrame:
        return self.layout(table).arrange(df) if table in PARTITION_KEYS else df

    def _typed_for(
        self, table: str, df: DataFrame, audit: Sequence[str] = ()
    ) -> DataFrame:
        """Cast ``df`` to the table schema plus ``audit`` columns; missing columns become null."""
        input_types = dict(df.dtypes)
        table_types = self._entry(table)["types"] if self.has(table) else input_types
        if input_types == (
            types := table_types | {name: input_types[name] for name in audit}
        ):
            return df
        exprs = {name: f"`{name}`" if name in input_types else "NULL" for name in types}
        return project(
            df, **{name: f"CAST({exprs[name]} AS {types[name]})" for name in types}
        )

    def _require_layout(self, table: str, reference: str) -> None:
        if self.layout(table) != self.layout(reference):
            raise ValueError(
                f"{table!r} is not declared with the layout of {reference!r}"
            )
