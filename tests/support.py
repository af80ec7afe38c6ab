"""Helpers for building small test tables and comparing results."""

import math
import tomllib
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from readerbase.sources.landing import EXPORT_LINES
from readerbase.sources.schemas import FEEDS, USER_REQUESTS
from readerbase.sources.store_schema import MODEL_RUNS, PRIOR_STORE

ALL_TABLES = (*FEEDS, PRIOR_STORE, MODEL_RUNS, EXPORT_LINES, USER_REQUESTS)
RESULT_COLUMNS = tomllib.loads(
    Path(__file__).with_name("result_columns.toml").read_text()
)
# Disable auto-broadcast joins and AQE partition coalescing to get the plans large tables would.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_DEFAULTS_BY_TYPE = {"date": date(2026, 5, 1), "timestamp_ntz": datetime(2026, 5, 1)}
_id_counter = count()


def may_datetime(day, hour=0, minute=0, second=0, microsecond=0):
    """Return a datetime in May 2026, the month before the default as-of date."""
    return datetime(2026, 5, day, hour, minute, second, microsecond)


def to_arrow_type(name):
    if name.startswith("array<"):
        return pa.list_(to_arrow_type(name[len("array<") : -1]))
    if name.startswith("decimal("):
        return pa.decimal128(*map(int, name[len("decimal(") : -1].split(",")))
    return _ARROW_TYPES[name]


def row(table, **overrides):
    """Build a row of the table, filling omitted columns with values that pass validation."""
    assert set(overrides) <= set(table.columns)
    record = {}
    for field in table.fields:
        if field.name in overrides or not field.required:
            value = overrides.get(field.name)
        elif field.default is not None:
            value = field.default
        elif field.type == "string":
            value = (
                field.allowed[0]
                if field.allowed
                else f"{field.name}-{next(_id_counter)}"
            )
        else:
            value = _DEFAULTS_BY_TYPE.get(field.type, 1)
        is_decimal = field.type.startswith("decimal") and value is not None
        record[field.name] = Decimal(str(value)) if is_decimal else value
    return record


def make_arrow_table(table, rows):
    schema = pa.schema(
        [(field.name, to_arrow_type(field.type)) for field in table.fields]
    )
    return pa.Table.from_pylist([row(table, **overrides) for overrides in rows], schema)


def make_df(spark, table, rows):
    """Build a DataFrame with the table's schema from partial rows."""
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def write_feeds(feeds_dir, rows_by_table):
    """Write one Parquet file per table from partial rows. Omitted tables are written empty."""
    Path(feeds_dir).mkdir(parents=True, exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table, [])),
            f"{feeds_dir}/{table.name}.parquet",
        )
    return str(feeds_dir)


def read_feed(feeds_dir, table):
    return pq.read_table(f"{feeds_dir}/{table.name}.parquet").to_pylist()


def read_feeds_before(feeds_dir, cutoff):
    """Return the rows of each feed that arrived before ``cutoff``."""
    return {
        t: [row for row in read_feed(feeds_dir, t) if row[t.arrival] < cutoff]
        for t in FEEDS
    }


def run_sql(statement, feeds_dir):
    """Run a SQL statement over the feeds in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            connection.read_parquet(f"{feeds_dir}/{table.name}.parquet").create_view(
                table.name
            )
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def collect_by_key(df, key="user_id"):
    """Collect a DataFrame into a dict of rows by ``key``, asserting that the key is unique."""
    rows = df.collect()
    by_key = {record[key]: record for record in rows}
    assert len(by_key) == len(rows)
    return by_key


def values(df, *columns):
    """Collect the given columns as sorted tuples, or a single column as sorted values."""
    rows = sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)
    return [value for (value,) in rows] if len(columns) == 1 else rows


def assert_columns(query, result_df):
    """Assert that the result has the column names and types declared for the query."""
    expected_schema = StructType.fromDDL(RESULT_COLUMNS[query])
    assert result_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in expected_schema
    ]


def assert_same_rows(actual, expected):
    """Assert that rows are equal, ignoring order. Only doubles are compared with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_cells_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sort_key(cells):
    """Return a sort key that orders by non-float values and uses floats only as tiebreakers."""
    non_floats = [repr(cell) for cell in cells if not isinstance(cell, float)]
    return non_floats, [cell for cell in cells if isinstance(cell, float)]


def _cells_equal(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return type(a) is type(b) and a == b


@contextmanager
def session_options(spark, options):
    original_conf = {name: spark.conf.get(name) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at(monkeypatch, owner, name, after_calls=0):
    """Patch ``owner.name`` to raise ``SimulatedCrash`` after ``after_calls`` normal calls."""
    original = getattr(owner, name)
    call_counter = count()

    def call_or_crash(*args, **kwargs):
        if next(call_counter) >= after_calls:
            raise SimulatedCrash(name)
        return original(*args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(owner, name, call_or_crash)
        yield
