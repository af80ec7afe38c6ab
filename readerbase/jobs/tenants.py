"""Tenant provisioning and table maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from readerbase.jobs.screening import keeping_verdicts
from readerbase.jobs.web_profiles import record_event_changes
from readerbase.sources.layout import DATE_LAYOUTS
from readerbase.sources.schemas import FEEDS, IDENTITY_BRIDGE, WEB_EVENTS, Table
from readerbase.sources.store_schema import FEATURE_STORE
from readerbase.sources.warehouse import SQL_NAMES, Warehouse

TENANT_TABLES = (*FEEDS, IDENTITY_BRIDGE, FEATURE_STORE)


def provision(warehouse: Warehouse, prefix: str = "") -> str:
    """Create the tenant's ten tables and their SQL namespace, and return the namespace name.

    The name is ``prefix`` followed by the tenant name. Existing tables keep their rows. Once
    provisioned, ``<namespace>.<table>`` always resolves to the latest published version. A
    namespace that belongs to another owner is rejected.
    """
    namespace = f"{prefix}{warehouse.tenant}".replace("-", "_").lower()
    with warehouse.atomic():
        for table in TENANT_TABLES:
            warehouse.create(table)
        table_names = [table.name for table in TENANT_TABLES]
        warehouse.set_note(SQL_NAMES, {"namespace": namespace, "tables": table_names})
    return namespace


def summarize_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """Query each table in a SQL namespace for its row count, user count and latest timestamp."""
    # Add a placeholder row per table so that empty tables still appear in the report.
    union_sql = " UNION ALL ".join(
        f"SELECT '{table.name}', user_id, 1,"
        f" {'last_seen_at' if table is IDENTITY_BRIDGE else 'created_at'}"
        f" FROM `{namespace}`.{table.name} UNION ALL SELECT '{table.name}', NULL, 0, NULL"
        for table in TENANT_TABLES
    )
    return spark.sql(f"""
        SELECT table_name, sum(held) AS row_count, count(DISTINCT user_id) AS users,
            sum(if(user_id IS NULL, held, 0)) AS anonymous_rows, max(seen_at) AS latest_at
        FROM ({union_sql}) AS stored(table_name, user_id, held, seen_at)
        GROUP BY table_name
    """)


def adopt(warehouse: Warehouse, table: Table, path: str) -> None:
    """Initialize a table by copying the Parquet data at ``path``. The source is not modified."""
    _write_with_layout(
        warehouse, table.name, warehouse.spark.read.schema(table.ddl).parquet(path)
    )


def compact(warehouse: Warehouse, table_name: str) -> None:
    """Rewrite a table as one directory of well-sized files. No job compacts automatically."""
    with keeping_verdicts(warehouse):
        revision = warehouse.revision(WEB_EVENTS.name)
        _write_with_layout(warehouse, table_name, warehouse.read(table_name))
        record_event_changes(warehouse, revision)


def _write_with_layout(warehouse: Warehouse, table_name: str, df: DataFrame) -> None:
    warehouse.replace(
        table_name,
        DATE_LAYOUTS[table_name].arrange(df) if table_name in DATE_LAYOUTS else df,
    )
