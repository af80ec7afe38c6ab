"""The weekly pipeline, from raw feeds to the serving cache."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from readerbase.functions import literal
from readerbase.jobs import features, segment
from readerbase.jobs.load import load_increment, reload_tables
from readerbase.jobs.select import with_selected_model
from readerbase.operators import monitoring
from readerbase.operators.frames import project, union_all
from readerbase.settings import DEFAULTS, Settings
from readerbase.sources.feeds import Feeds
from readerbase.sources.schemas import DAILY_FEEDS
from readerbase.sources.store_schema import FEATURE_STORE, MODEL_COLUMNS, MODEL_RUNS
from readerbase.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ALERTS = "alerts"
PREVIOUS_STORE = "previous_feature_store"
PROGRESS = "weekly_run"
STEPS = ("load", "build_features", "segment", "export", "raise_alerts")


@dataclass(frozen=True)
class WeeklyRun:
    """One tenant's pipeline run for the week of ``settings.as_of``.

    Each step commits its tables atomically with a progress checkpoint, so an interrupted run
    resumes at the first incomplete step.
    """

    feeds: Feeds
    warehouse: Warehouse
    settings: Settings = DEFAULTS

    def run(self, resume: bool = True) -> DataFrame:
        """Run the remaining steps and return each account's new features and model results."""
        self.advance(resume=resume)
        new_features = self.warehouse.read(features.COMPUTED_FEATURES).drop(
            *MODEL_COLUMNS
        )
        return new_features.join(self.warehouse.read(segment.SEGMENTATION), "user_id")

    def advance(self, through: str = STEPS[-1], resume: bool = True) -> None:
        """Run the remaining steps up to and including ``through``."""
        week = self.settings.as_of.isoformat()
        progress = self.warehouse.note(PROGRESS)
        finished = (
            progress["finished"]
            if resume and progress and progress["as_of"] == week
            else []
        )
        for step in STEPS[len(finished) : STEPS.index(through) + 1]:
            log.info("week of %s: %s", week, step)
            with self.warehouse.atomic():
                getattr(self, step)()
                finished = [*finished, step]
                self.warehouse.set_note(PROGRESS, {"as_of": week, "finished": finished})

    def load(self) -> None:
        """Update the source tables and the identity bridge, quarantining rejected rows."""
        if self.settings.sources.incremental:
            load_increment(self.feeds, self.warehouse)
        else:
            reload_tables(self.feeds, self.warehouse)

    def build_features(self) -> None:
        """Stitch, build, validate and upsert features. Snapshot the old store for drift checks."""
        new_features = features.build_features(self.warehouse, self.settings)
        if self.warehouse.has(FEATURE_STORE.name) and self.warehouse.folders(
            FEATURE_STORE.name
        ):
            self.warehouse.snapshot(FEATURE_STORE.name, PREVIOUS_STORE)
        features.store_features(self.warehouse, new_features)

    def segment(self) -> None:
        """Fit, score and log. Write back model columns only if the silhouette threshold is met."""
        new_features = self.warehouse.read(features.COMPUTED_FEATURES)
        settings = with_selected_model(self.warehouse, self.settings)
        segment.segment_audience(self.warehouse, new_features, settings)

    def export(self) -> None:
        """Refresh the serving cache if the latest model was published."""
        if self.warehouse.note(segment.LAST_RUN)["published"]:
            segment.export_persona_cache(self.warehouse, self.settings)

    def raise_alerts(self) -> None:
        """Append this week's load size, coverage, drift and run history alerts."""
        warehouse = self.warehouse
        quality = self.settings.quality
        new_features = warehouse.read(features.COMPUTED_FEATURES)
        week_start = literal(self.settings.as_of - timedelta(weeks=1))
        run_filter = f"run_id = {warehouse.note(segment.LAST_RUN)['run_id']}"

        daily_feeds = {table.name: self.feeds.raw(table) for table in DAILY_FEEDS}
        loads = monitoring.load_size_deviation(daily_feeds, quality).filter(
            f"load_date > {week_start}"
        )
        coverage = monitoring.feature_coverage(new_features, quality)
        runs = monitoring.run_alerts(warehouse.read(MODEL_RUNS.name), quality).filter(
            run_filter
        )
        alerts = [
            _build_alerts("load_size", "table_name", loads.filter("alert")),
            _build_alerts(
                "coverage",
                "'features'",
                coverage.filter("web_alert OR demographic_alert"),
            ),
            _build_alerts(
                "run_history",
                "run_id",
                runs.filter("silhouette_alert OR runtime_alert"),
            ),
        ]
        if (previous := warehouse.find(PREVIOUS_STORE)) is not None:
            feature_drift = monitoring.feature_drift(previous, new_features, quality)
            clustered = warehouse.read(segment.SEGMENTATION).filter(
                "cluster_id IS NOT NULL"
            )
            previous_clustered = previous.filter("cluster_id IS NOT NULL")
            persona_drift = monitoring.persona_drift(
                previous_clustered, clustered, quality
            )
            alerts.append(
                _build_alerts(
                    "feature_drift",
                    "feature",
                    feature_drift.filter("alert AND drifted"),
                )
            )
            alerts.append(
                _build_alerts(
                    "persona_drift", "persona_label", persona_drift.filter("alert")
                )
            )
        dated_alerts = project(
            union_all(alerts), "*", as_of=literal(self.settings.as_of)
        )
        warehouse.append(ALERTS, dated_alerts)


def _build_alerts(kind: str, subject_expr: str, findings: DataFrame) -> DataFrame:
    return project(
        findings,
        kind=literal(kind),
        subject=f"string({subject_expr})",
        detail="to_json(struct(*))",
    )
