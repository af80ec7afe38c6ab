"""Shared helpers for queries that run jobs which write to a warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from readerbase.functions import literal
from readerbase.jobs.tenants import adopt
from readerbase.session import run_concurrently
from readerbase.settings import DEFAULTS
from readerbase.sources.feeds import Feeds
from readerbase.sources.schemas import DeliveryMode, Table
from readerbase.sources.store_schema import FEATURE_STORE, MODEL_RUNS, PRIOR_STORE
from readerbase.sources.warehouse import Warehouse

PREVIOUS_RUN_TIME = DEFAULTS.run_time - timedelta(weeks=1)


def create_trial_warehouse(feeds: Feeds) -> Warehouse:
    """Create a scratch warehouse seeded with last week's feature store and run log."""
    return create_seeded_warehouse(
        feeds, {FEATURE_STORE: PRIOR_STORE, MODEL_RUNS: MODEL_RUNS}
    )


def create_seeded_warehouse(
    feeds: Feeds, source_by_target: Mapping[Table, Table]
) -> Warehouse:
    """Create a scratch warehouse, seeding each target table with a copy of its source feed."""
    warehouse = Warehouse.scratch(feeds.spark)

    def seed_table(table: Table) -> None:
        adopt(warehouse, table, feeds.path(source_by_target[table]))

    with warehouse.atomic():
        run_concurrently(feeds.spark, seed_table, source_by_target)
    return warehouse


def split_at_previous_run(
    feed: DataFrame, arrival: str = "created_at"
) -> tuple[DataFrame, DataFrame]:
    """Split a feed into rows that arrived before the previous weekly run and rows since then."""
    before_cutoff = f"{arrival} < {literal(PREVIOUS_RUN_TIME)}"
    return feed.filter(before_cutoff), feed.filter(f"NOT {before_cutoff}")


@dataclass(frozen=True, kw_only=True)
class WeeklyDelivery(Feeds):
    """Feeds as of the previous weekly run or, if ``latest``, the data delivered since then."""

    latest: bool

    def raw(self, table: Table) -> DataFrame:
        feed = super().raw(table)
        if self.latest and table.delivery is DeliveryMode.SNAPSHOT:
            return feed
        previous_df, new_df = split_at_previous_run(feed, table.arrival)
        return new_df if self.latest else previous_df
