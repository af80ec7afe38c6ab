"""Export reader records for data subject access requests."""

from __future__ import annotations

from pyspark.sql import DataFrame

from readerbase.functions import literal, literals
from readerbase.operators.frames import project, union_all
from readerbase.operators.joins import KeyFilter, lookup_join
from readerbase.sources.schemas import FEEDS, IDENTITY_BRIDGE, WEB_EVENTS, Table
from readerbase.sources.store_schema import FEATURE_STORE, PRIOR_STORE
from readerbase.sources.warehouse import Warehouse

READER_RECORDS = "reader_records"
RECORDED_TABLES = (*FEEDS, IDENTITY_BRIDGE, FEATURE_STORE, PRIOR_STORE)

_DEVICE = IDENTITY_BRIDGE.key
_VERSION_TIMESTAMP_COLUMNS = ("updated_at", "created_at", "last_seen_at")
_JSON_OPTIONS = (
    "ignoreNullFields",
    "false",
    "timestampNTZFormat",
    "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
)


def export_records(warehouse: Warehouse, readers: DataFrame) -> DataFrame:
    """Overwrite the tenant's export with all rows for ``readers`` in existing ``RECORDED_TABLES``.

    Each row is serialized as a JSON ``record``. ``matched_by`` is 'user', or 'device' for a
    signed-out web event whose device the bridge maps to the reader. For a small set of readers,
    only their buckets and the row groups that pass a bloom filter are read.
    """
    stored = {
        t: warehouse.read(t.name) for t in RECORDED_TABLES if warehouse.has(t.name)
    }
    events = warehouse.read(WEB_EVENTS.name)
    bridge = warehouse.read(IDENTITY_BRIDGE.name)
    with warehouse.atomic():
        user_filter = KeyFilter(warehouse.stage(readers.select("user_id").distinct()))
        owners = warehouse.stage(user_filter.of(bridge).select(_DEVICE, "user_id"))
        by_user = (
            _to_reader_records(user_filter.of(df), table, "user")
            for table, df in stored.items()
        )

        device_filter = KeyFilter(owners.select(_DEVICE))
        signed_out = device_filter.of(events.filter("user_id IS NULL"))
        anonymous_records = _to_reader_records(
            signed_out, WEB_EVENTS, "device", holder=_DEVICE
        )
        by_device = lookup_join(
            anonymous_records, owners, _DEVICE, spread_by="row_key"
        ).drop(_DEVICE)
        return warehouse.replace(READER_RECORDS, union_all([*by_user, by_device]))


def _to_reader_records(
    df: DataFrame, table: Table, matched_by: str, holder: str = "user_id"
) -> DataFrame:
    return project(
        df,
        table_name=literal(table.name),
        row_key=table.key,
        **{holder: holder},
        matched_by=literal(matched_by),
        version_at=next(
            name for name in _VERSION_TIMESTAMP_COLUMNS if name in table.columns
        ),
        record=f"to_json(struct(*), map({literals(_JSON_OPTIONS)}))",
    )
