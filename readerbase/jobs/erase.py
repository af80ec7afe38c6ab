"""Erase user accounts from a tenant's tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from readerbase.functions import literal
from readerbase.jobs.erasures import record_erasure, apply_erasures
from readerbase.jobs.identity import DEVICE_SIGHTINGS, STITCHED_EVENTS
from readerbase.jobs.ingest import REJECTED_LINES
from readerbase.jobs.merges import revise
from readerbase.jobs.records import READER_RECORDS
from readerbase.jobs.screening import keeping_verdicts
from readerbase.jobs.segment import PERSONA_CACHE
from readerbase.jobs.web_profiles import PROFILE_TABLES, record_event_changes
from readerbase.operators.frames import (
    aggregate,
    assign,
    from_records,
    project,
    union_all,
)
from readerbase.operators.joins import KeyFilter, flag_members
from readerbase.session import run_concurrently
from readerbase.sources.layout import UPSELL_SIGNALS, UPSELL_TRIGGERS
from readerbase.sources.schemas import FEEDS, IDENTITY_BRIDGE, WEB_EVENTS
from readerbase.sources.warehouse import Warehouse

# Erasing an account nulls its user_id in ANONYMIZED_TABLES and deletes its rows in CASCADED_TABLES.
ANONYMIZED_TABLES = (
    *(feed.name for feed in FEEDS if feed.outlives_user),
    STITCHED_EVENTS,
    DEVICE_SIGHTINGS,
)
CASCADED_TABLES = (
    *(feed.name for feed in FEEDS if not feed.outlives_user),
    *(feed.quarantine for feed in FEEDS),
    IDENTITY_BRIDGE.name,
    REJECTED_LINES,
    PERSONA_CACHE,
    READER_RECORDS,
    UPSELL_SIGNALS,
    UPSELL_TRIGGERS,
    *PROFILE_TABLES,
)
# Landed rows are input to the next full load, so they are treated like incoming rows.
_LANDED_TABLES = {
    name: feed for feed in FEEDS for name in (feed.landed, feed.landed_quarantine)
}


def get_requested_user_ids(requests_df: DataFrame) -> DataFrame:
    """Return the ``user_id`` values listed in erasure requests."""
    return requests_df.filter("request_type = 'erase'").selectExpr(
        "explode(user_ids) AS user_id"
    )


def erase_users(
    warehouse: Warehouse, users: DataFrame, purge: Sequence[str] = ()
) -> DataFrame:
    """Delete or anonymize the rows of ``users`` in all source tables in one atomic commit.

    The erased ids are recorded in the same commit and applied to every later load. Small sets of
    users are located with the files' bloom filters, and only affected partitions are rewritten; the
    old files stay on disk until ``Warehouse.superseded_folders`` have been purged. Derived tables
    such as the feature store keep their rows unless listed in ``purge``.

    Returns before and after row counts for every table that has a ``user_id``. Evaluating the
    result scans that column in full.
    """

    def erase_rows(name: str, df: DataFrame) -> DataFrame:
        if name in _LANDED_TABLES and name not in purge:
            return apply_erasures(warehouse, df, _LANDED_TABLES[name])
        flagged_df = flag_members(
            df, erased_ids_df, "user_id", "is_erased", spread_by=df.columns[0]
        )
        if name in ANONYMIZED_TABLES and name not in purge:
            return assign(flagged_df, user_id="if(is_erased, NULL, user_id)").select(
                *df.columns
            )
        return flagged_df.filter("NOT is_erased").select(*df.columns)

    def erase_from_table(name: str) -> DataFrame:
        return revise(warehouse, name, user_filter, partial(erase_rows, name))

    with keeping_verdicts(warehouse):
        all_tables = sorted({*warehouse.tables(), *purge})
        revision = warehouse.revision(WEB_EVENTS.name)
        user_tables = [
            name for name in all_tables if "user_id" in warehouse.columns(name)
        ]
        before = {name: warehouse.read(name) for name in user_tables}
        erased_ids_df = warehouse.stage(
            users.filter("user_id IS NOT NULL").select("user_id").distinct()
        )
        user_filter = KeyFilter(erased_ids_df)
        record_erasure(
            warehouse, erased_ids_df, keep_unlinked=WEB_EVENTS.name not in purge
        )
        target_tables = sorted(
            {*ANONYMIZED_TABLES, *CASCADED_TABLES, *_LANDED_TABLES, *purge}
            & {*user_tables}
        )
        matched_rows = dict(
            zip(
                target_tables,
                run_concurrently(warehouse.spark, erase_from_table, target_tables),
            )
        )
        if (events_df := matched_rows.get(WEB_EVENTS.name)) is not None:
            # The users' profiles are already deleted, and their retained events are now anonymous.
            record_event_changes(
                warehouse, revision, added=erase_rows(WEB_EVENTS.name, events_df)
            )
        after = {name: warehouse.read(name) for name in user_tables}
    return _compare_row_counts(warehouse, before, after)


def audit_erasure(
    snapshots: Mapping[tuple[str, str], DataFrame], requested: DataFrame
) -> DataFrame:
    """Count the rows, users, anonymous rows and rows of ``requested`` users in each snapshot.

    ``snapshots`` is keyed by stage and table name, and ``requested`` must hold distinct user ids.
    Snapshots that are identical across stages are read only once.
    """
    unique_dfs, index_records = {}, []
    for (stage, name), df in snapshots.items():
        snapshot_id = next(
            (i for i, seen_df in unique_dfs.items() if seen_df.sameSemantics(df)),
            len(unique_dfs),
        )
        unique_dfs[snapshot_id] = df
        index_records.append({"stage": stage, "table_name": name, "state": snapshot_id})
    combined_df = union_all(
        project(df, "user_id", state=literal(i)) for i, df in unique_dfs.items()
    )
    user_counts_df = aggregate(combined_df, "state", "user_id", held="count(*)")
    flagged_df = user_counts_df.join(
        project(requested, "user_id", requested="true"), "user_id", "left"
    )
    metrics = {
        "row_count": "sum(held)",
        "users": "count(user_id)",
        "anonymous_rows": "sum(if(user_id IS NULL, held, 0))",
        "requested_rows": "sum(if(requested, held, 0))",
    }
    index_df = from_records(
        combined_df.sparkSession,
        index_records,
        "stage string, table_name string, state int",
    )
    report_df = index_df.join(
        aggregate(flagged_df, "state", **metrics), "state", "left"
    )
    return project(
        report_df,
        "stage",
        "table_name",
        **{metric: f"coalesce({metric}, 0)" for metric in metrics},
    )


def _compare_row_counts(
    warehouse: Warehouse, before: dict[str, DataFrame], after: dict[str, DataFrame]
) -> DataFrame:
    # Add a placeholder row with a null stage per table, so empty tables appear in the report.
    placeholders = [{"table_name": name} for name in before]
    schema = "table_name string, stage string, user_id string"
    dfs = [from_records(warehouse.spark, placeholders, schema)]
    for stage, tables in {"before": before, "after": after}.items():
        for name, df in tables.items():
            dfs.append(
                project(df, "user_id", table_name=literal(name), stage=literal(stage))
            )
    is_before = "stage = 'before'"
    is_after = "stage = 'after'"
    return aggregate(
        union_all(dfs),
        "table_name",
        rows_before=f"count_if({is_before})",
        rows_deleted=f"count_if({is_before}) - count_if({is_after})",
        rows_nulled=f"count_if({is_after} AND user_id IS NULL) - count_if({is_before} AND user_id IS NULL)",
        rows_after=f"count_if({is_after})",
        users_after=f"count(DISTINCT if({is_after}, user_id, NULL))",
    )
