"""The command line: one subcommand per job. The exit status is 0 only if the job succeeded."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from readerbase.jobs import (
    erase,
    features,
    history,
    identity,
    refresh,
    segment,
    select,
    tenants,
)
from readerbase.jobs.ingest import ingest_export
from readerbase.jobs.load import load_increment, load_sources
from readerbase.jobs.records import READER_RECORDS, export_records
from readerbase.jobs.weekly import WeeklyRun
from readerbase.operators import micro_segments, upsell, validation
from readerbase.operators.frames import aggregate
from readerbase.operators.timelines import persona_spells
from readerbase.plans import discover_queries
from readerbase.session import session_builder
from readerbase.settings import Settings
from readerbase.sources import schemas
from readerbase.sources.exports import EXPORTS
from readerbase.sources.feeds import FEED_FORMATS, Feeds
from readerbase.sources.landing import read_lines
from readerbase.sources.store_schema import FEATURE_STORE, MODEL_RUNS
from readerbase.sources.warehouse import DEFAULT_TENANT, Warehouse
from readerbase.streaming import jobs as streams
from readerbase.streaming.file_stream import FileStream
from readerbase.streaming.offers import trigger_offers
from readerbase.streaming.validated import ingest_validated
from readerbase.streaming.visits import maintain_visits

log = logging.getLogger("readerbase")

MAX_DISPLAY_ROWS = 100
IMPORTABLE_TABLES = {
    table.name: table for table in (*schemas.FEEDS, FEATURE_STORE, MODEL_RUNS)
}
STREAMS: dict[str, Callable[[FileStream, Settings], DataFrame]] = {
    "events": lambda stream, _: streams.ingest_events(stream),
    "bridge": lambda stream, _: streams.maintain_bridge(stream),
    "visits": lambda stream, settings: maintain_visits(stream, settings.sources),
    "web-features": lambda stream, _: streams.maintain_web_profiles(stream),
    "upsell": lambda stream, settings: _trigger_offers(stream, settings),
    "commerce": lambda stream, _: streams.maintain_commerce_features(stream),
    "subscriptions": lambda stream, settings: streams.maintain_subscription_features(
        stream, settings.as_of
    ),
    **{
        f"validated-{table.name}": lambda stream, _, table=table: ingest_validated(
            stream, table
        )
        for table in schemas.DAILY_FEEDS
    },
}


@dataclass
class Commands:
    """The subcommands. Each returns a small DataFrame to print, or nothing."""

    spark: SparkSession
    options: argparse.Namespace

    @cached_property
    def warehouse(self) -> Warehouse:
        key_partitions = vars(self.options).get("key_partitions")
        return Warehouse(
            self.spark, self.options.warehouse, self.options.tenant, key_partitions
        )

    @cached_property
    def feeds(self) -> Feeds:
        return Feeds(self.spark, self.options.feeds, self.options.format)

    @cached_property
    def settings(self) -> Settings:
        file = self.options.settings
        text = file.read_text(encoding="utf-8") if file else ""
        settings = Settings.from_toml(text, as_of=date.today())
        return replace(settings, as_of=self.options.as_of or settings.as_of)

    @cached_property
    def readers(self) -> DataFrame:
        return self.spark.createDataFrame([*zip(self.options.users)], "user_id string")

    def provision(self) -> DataFrame:
        """Create the tenant's ten tables, open to SQL by name. Existing ones keep their rows."""
        return tenants.summarize_tables(
            self.spark, tenants.provision(self.warehouse, self.options.prefix)
        )

    def sql(self) -> DataFrame:
        """Run a statement over the tables of a provisioned tenant."""
        self.warehouse.register()
        return self.spark.sql(self.options.statement)

    def adopt(self) -> None:
        """Start a table from existing Parquet data, such as last week's feature store."""
        tenants.adopt(
            self.warehouse, IMPORTABLE_TABLES[self.options.table], self.options.path
        )

    def load(self) -> DataFrame:
        """Load the eight feeds under the tables' constraints."""
        truncate = self.options.truncate
        return load_sources(
            self.feeds, self.warehouse, truncate, keep_stored=not truncate
        )

    def refresh(self) -> None:
        """Apply the feeds' latest deliveries to the source tables and the identity bridge."""
        if self.options.on_trust:
            refresh.refresh_sources(self.feeds, self.warehouse, self.settings.sources)
        else:
            load_increment(self.feeds, self.warehouse)

    def ingest(self) -> DataFrame:
        """Load landed export files, quarantining bad lines."""
        export = EXPORTS[self.options.export]
        lines = read_lines(self.spark, self.options.landing)
        accounts = self.warehouse.read(schemas.USER_ACCOUNTS.name)
        outcome = ingest_export(self.warehouse, export, lines, accounts)
        return aggregate(outcome.lines, "status", lines="count(*)")

    def stream(self) -> None:
        """Keep a table current from Parquet files in a landing folder."""
        stream = FileStream(
            self.warehouse, self.options.landing, poll=self.options.poll
        )
        STREAMS[self.options.job](stream, self.settings)

    def stitch(self) -> None:
        """Write the stored web events with signed-out ones attributed to accounts."""
        identity.write_stitched_events(
            self.warehouse, self.warehouse.read(schemas.WEB_EVENTS.name)
        )

    def erase(self) -> DataFrame:
        """Carry out the erasure requests in the feeds folder."""
        users = erase.get_requested_user_ids(self.feeds.raw(schemas.USER_REQUESTS))
        purge = self.warehouse.tables() if self.options.everywhere else ()
        return erase.erase_users(self.warehouse, users, purge)

    def build_features(self) -> DataFrame:
        """Build and validate fresh features, and upsert them into the store."""
        with self.warehouse.atomic():
            fresh = features.build_features(self.warehouse, self.settings)
            stored = features.store_features(
                self.warehouse, fresh, self.options.truncate
            )
        return aggregate(stored, "action", users="count(*)")

    def validate(self) -> None:
        """Run every check on the feature store, and fail if any does."""
        checks = features.validate_features(self.warehouse, self.settings.quality)
        saved = self.warehouse.replace("feature_store_checks", checks)
        saved.show(MAX_DISPLAY_ROWS, truncate=False)
        validation.enforce_checks(saved)

    def discover_k(self) -> DataFrame:
        """Estimate the natural number of clusters by density."""
        return select.discover_groups(self.warehouse, self.settings)

    def select_model(self) -> DataFrame:
        """Rank the candidate models and save the best for later runs."""
        return select.select_model(self.warehouse, self.settings)

    def deploy_model(self) -> DataFrame:
        """Discover, rank the candidates and segment with the best; fail if it is held back."""
        results = select.evaluate_and_deploy(self.warehouse, self.settings)
        if results.isEmpty():
            raise validation.QualityGateError(
                "there are too few readers for any candidate"
            )
        return self._published(results)

    def timeline(self) -> DataFrame | None:
        """Extract some readers' web activity for a range of days."""
        options = self.options
        events = identity.read_timelines(
            self.warehouse, self.readers, options.first, options.last
        )
        ordered = events.orderBy("user_id", "position")
        return ordered.write.parquet(options.output) if options.output else ordered

    def export_records(self) -> None:
        """Export everything that is held on some readers and their devices, and print where."""
        export_records(self.warehouse, self.readers)
        print(*self.warehouse.folders(READER_RECORDS), sep="\n")

    def backfill_history(self) -> DataFrame:
        """Write monthly snapshots of features and personas, and each reader's persona spells."""
        options, warehouse = self.options, self.warehouse
        months = (options.first, options.last, self.settings, options.redo)
        snapshots = history.backfill_snapshots(self.feeds, warehouse, *months)
        spells = warehouse.replace("persona_spells", persona_spells(snapshots))
        return aggregate(spells, "previous_label", "persona_label", moves="count(*)")

    def micro_segments(self) -> DataFrame:
        """Store the combinations of traits that many readers share, and show the most telling."""
        store, accounts = map(
            self.warehouse.read, (FEATURE_STORE.name, schemas.USER_ACCOUNTS.name)
        )
        traits = micro_segments.reader_traits(store, accounts)
        found = micro_segments.mine_closed_segments(traits, self.options.min_share)
        return self.warehouse.replace("micro_segments", found).orderBy(
            "lift", ascending=False
        )

    def segment(self) -> DataFrame:
        """Fit a model on the stored features and publish its results; fail if it is held back."""
        settings = select.with_selected_model(self.warehouse, self.settings)
        store = self.warehouse.read(FEATURE_STORE.name)
        return self._published(
            segment.segment_audience(self.warehouse, store, settings)
        )

    def rescore(self) -> DataFrame:
        """Roll the store's model columns back to an approved run."""
        restored = segment.rescore_from_run(
            self.warehouse, self.options.run_id, self.settings
        )
        return aggregate(restored, "persona_label", users="count(*)")

    def export_cache(self) -> None:
        """Export personas and scores for the serving cache, and print where they are."""
        segment.export_persona_cache(self.warehouse, self.settings)
        print(*self.warehouse.folders(segment.PERSONA_CACHE), sep="\n")

    def weekly(self) -> DataFrame:
        """Do the whole weekly run, or what is left of it; fail if the model is held back."""
        run = WeeklyRun(self.feeds, self.warehouse, self.settings)
        return self._published(run.run(resume=not self.options.from_scratch))

    def compact(self) -> None:
        """Rewrite a table's many small files as one folder of well-sized ones."""
        tenants.compact(self.warehouse, self.options.table)

    def superseded(self) -> None:
        """List the folders that no table uses any more, so that they can be purged."""
        print(*self.warehouse.superseded_folders(), sep="\n")

    def query(self) -> DataFrame | None:
        """Run a ready-made query on a folder of Parquet feeds."""
        result = discover_queries()[self.options.name](self.spark, self.options.feeds)
        return (
            result.write.parquet(self.options.output) if self.options.output else result
        )

    def _published(self, results: DataFrame) -> DataFrame:
        run = self.warehouse.note(segment.LAST_RUN)
        if not run["published"]:
            raise validation.QualityGateError(
                f"run {run['run_id']} missed the silhouette gate"
            )
        return aggregate(results, "persona_label", users="count(*)")


def _trigger_offers(stream: FileStream, settings: Settings) -> DataFrame:
    """A validated stream keeps the replaced versions that say who was paying in the past."""
    warehouse = stream.warehouse
    table = schemas.SUBSCRIPTIONS
    versions = warehouse.read(table.name)
    if (refused := warehouse.find(table.quarantine)) is not None:
        replaced = refused.filter("reason = 'superseded'")
        versions = versions.unionByName(replaced.select(table.columns))
    store, accounts = map(
        warehouse.read, (FEATURE_STORE.name, schemas.USER_ACCOUNTS.name)
    )
    prospects = upsell.select_prospects(store, accounts, versions, settings.upsell)
    return trigger_offers(stream, prospects, settings.upsell)


def build_parser() -> argparse.ArgumentParser:
    tenant = argparse.ArgumentParser(add_help=False)
    tenant.add_argument(
        "--warehouse", required=True, help="root folder of all tenants' tables"
    )
    tenant.add_argument("--tenant", default=DEFAULT_TENANT)
    tenant.add_argument("--settings", type=Path, help="the tenant's TOML file")
    tenant.add_argument(
        "--as-of", type=date.fromisoformat, help="YYYY-MM-DD; today if omitted"
    )
    feeds = argparse.ArgumentParser(add_help=False)
    feeds.add_argument("--feeds", required=True, help="folder of the delivered feeds")
    feeds.add_argument("--format", choices=FEED_FORMATS, default="parquet")
    days = argparse.ArgumentParser(add_help=False)
    days.add_argument("--first", type=date.fromisoformat, required=True)
    days.add_argument("--last", type=date.fromisoformat, required=True)
    landing = argparse.ArgumentParser(add_help=False)
    landing.add_argument(
        "--landing", required=True, help="folder in which the files arrive"
    )

    parser = argparse.ArgumentParser(prog="readerbase", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="command")

    def command(
        method: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = method.__name__.replace("_", "-")
        sub = subcommands.add_parser(name, help=method.__doc__, parents=parents)
        sub.set_defaults(method=method)
        return sub

    provision = command(Commands.provision, tenant)
    provision.add_argument(
        "--prefix", default="", help="put before the tenant's name in SQL"
    )
    provision.add_argument(
        "--key-partitions", type=int, help="for a new tenant's keyed tables"
    )
    command(Commands.sql, tenant).add_argument("statement")
    adopt = command(Commands.adopt, tenant)
    adopt.add_argument("table", choices=IMPORTABLE_TABLES)
    adopt.add_argument("path")
    command(Commands.load, tenant, feeds).add_argument(
        "--truncate",
        action="store_true",
        help="drop what the feeds lack; files can land again",
    )
    command(Commands.refresh, tenant, feeds).add_argument(
        "--on-trust",
        action="store_true",
        help="do not validate new rows, but resolve their users",
    )
    command(Commands.ingest, tenant, landing).add_argument("export", choices=EXPORTS)
    stream = command(Commands.stream, tenant, landing)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--poll", help='keep running at this interval, such as "1 minute"'
    )
    command(Commands.stitch, tenant)
    command(Commands.erase, tenant, feeds).add_argument(
        "--everywhere",
        action="store_true",
        help="delete the users' rows from every table",
    )
    command(Commands.build_features, tenant).add_argument(
        "--truncate",
        action="store_true",
        help="empty the store first, model results included",
    )
    command(Commands.validate, tenant)
    command(Commands.discover_k, tenant)
    command(Commands.select_model, tenant)
    command(Commands.deploy_model, tenant)
    timeline = command(Commands.timeline, tenant, days)
    timeline.add_argument("users", nargs="+")
    timeline.add_argument("--output", help="write all events to this new folder")
    command(Commands.export_records, tenant).add_argument("users", nargs="+")
    command(Commands.backfill_history, tenant, feeds, days).add_argument(
        "--redo", action="store_true", help="build the months that are done again"
    )
    command(Commands.micro_segments, tenant).add_argument(
        "--min-share", type=float, default=micro_segments.MIN_SHARE
    )
    command(Commands.segment, tenant)
    command(Commands.rescore, tenant).add_argument("run_id", type=int)
    command(Commands.export_cache, tenant)
    command(Commands.weekly, tenant, feeds).add_argument(
        "--from-scratch",
        action="store_true",
        help="redo the steps that have finished this week",
    )
    command(Commands.compact, tenant).add_argument("table")
    command(Commands.superseded, tenant)
    query = command(Commands.query)
    query.add_argument("name", choices=sorted(discover_queries()), metavar="name")
    query.add_argument("--feeds", required=True, help="folder of the delivered feeds")
    query.add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = options.method(Commands(session_builder().getOrCreate(), options))
        if result is not None:
            result.show(MAX_DISPLAY_ROWS, truncate=False)
    except validation.QualityGateError as failure:
        log.error("quality gate: %s", failure)
        return 1
    except Exception:
        log.exception("%s failed", options.method.__name__)
        return 1
    return 0
