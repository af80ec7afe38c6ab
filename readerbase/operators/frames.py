"""DataFrame helpers shared by the other operators."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def aggregate(rows: DataFrame, *keys: str, **measures: str) -> DataFrame:
    """Group by ``keys`` and compute the named ``measures``; both are SQL expressions."""
    return rows.groupBy(*map(F.expr, keys)).agg(
        *map(F.expr, alias_expressions(measures))
    )


def project(rows: DataFrame, *columns: str, **expressions: str) -> DataFrame:
    """Select ``columns``, followed by the named SQL ``expressions``."""
    return rows.selectExpr(*columns, *alias_expressions(expressions))


def assign(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add the named SQL ``expressions`` as columns, replacing any column of the same name."""
    return rows.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [f"{expr} AS `{name}`" for name, expr in expressions.items()]


def union_all(dfs: Iterable[DataFrame | None]) -> DataFrame:
    """Union DataFrames by column name, skipping None entries (tables that do not exist yet)."""
    return reduce(DataFrame.unionByName, (df for df in dfs if df is not None))


def from_records(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few records, such as fitted model parameters."""
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(table, schema).coalesce(1)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` without running the query."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def needs_shuffle(rows: DataFrame) -> bool:
    """Return whether the physical plan has a non-broadcast exchange, without running the query."""
    return bool(
        re.search(r"\bExchange\b", rows._jdf.queryExecution().executedPlan().toString())
    )
