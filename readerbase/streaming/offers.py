"""Trigger subscription offers from a stream of paywall hits."""

from __future__ import annotations

from pyspark.sql import DataFrame

from readerbase.jobs import events
from readerbase.jobs.erasures import apply_erasures
from readerbase.operators import upsell
from readerbase.settings import DEFAULTS, UpsellSettings
from readerbase.sources.layout import DATE_LAYOUTS, UPSELL_SIGNALS, UPSELL_TRIGGERS
from readerbase.sources.schemas import IDENTITY_BRIDGE, USER_ACCOUNTS, WEB_EVENTS
from readerbase.sources.scratch import ScratchSpace
from readerbase.streaming.file_stream import FileStream


def trigger_offers(
    stream: FileStream, prospects: DataFrame, settings: UpsellSettings = DEFAULTS.upsell
) -> DataFrame:
    """Maintain one trigger per reader and week for the readers from ``upsell.select_prospects``.

    ``prospects`` is snapshotted at startup. Each micro-batch reads and rewrites only the weeks its
    signals fall in. Signals are persisted, so redelivered ones are deduplicated and a late-arriving
    earlier signal corrects that week's trigger. Erased readers are excluded.
    """
    warehouse = stream.warehouse

    def process_batch(batch: DataFrame) -> None:
        raw_signals_df = upsell.signals(
            batch, warehouse.read(IDENTITY_BRIDGE.name), prospects_df, settings
        )
        signals_df = warehouse.stage(
            apply_erasures(warehouse, raw_signals_df, USER_ACCOUNTS)
        )
        extent = DATE_LAYOUTS[UPSELL_SIGNALS].measure(signals_df)
        new_df = events.filter_new_rows(warehouse, signals_df, extent, [UPSELL_SIGNALS])
        appended_df = warehouse.append(
            UPSELL_SIGNALS, extent.gather(new_df, drop_copies=True)
        ).read()
        triggers_df = upsell.weekly_triggers(
            appended_df, warehouse.find(UPSELL_TRIGGERS, extent.partitions)
        )
        partitioned_df = DATE_LAYOUTS[UPSELL_TRIGGERS].arrange(triggers_df)
        warehouse.overwrite(UPSELL_TRIGGERS, partitioned_df, extent.partitions)

    with ScratchSpace() as scratch:
        prospects_df = scratch.keep(prospects)
        return stream.maintain(UPSELL_TRIGGERS, stream.read(WEB_EVENTS), process_batch)
