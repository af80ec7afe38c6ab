"""Weekly model training, feature store write-back, rollback and persona cache export."""

from __future__ import annotations

import logging
import time
from decimal import ROUND_HALF_UP, Decimal
from functools import partial

from pyspark.sql import DataFrame

from readerbase.functions import literal
from readerbase.jobs.erasures import apply_erasures
from readerbase.jobs.merges import upsert_rows
from readerbase.modeling.clustering import Clustering, fit_clustering
from readerbase.modeling.runs import Run, get_approved_run
from readerbase.modeling.scaling import filter_eligible
from readerbase.modeling.scoring import Scorer
from readerbase.modeling.silhouette import draw_sample, mean_silhouettes, scale_sample
from readerbase.operators.activation import build_cache_entries
from readerbase.operators.frames import aggregate, from_records, project
from readerbase.operators.versions import upsert
from readerbase.session import run_concurrently
from readerbase.settings import DEFAULTS, ClusteringSettings, Settings
from readerbase.sources.store_schema import (
    FEATURE_STORE,
    MODEL_COLUMNS,
    MODEL_FEATURES,
    MODEL_RUNS,
)
from readerbase.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SEGMENTATION = "segmentation"
RESCORED = "rescored"
FITTED_MODELS = "fitted_models"
RUN_PERSONAS = "run_personas"
RUN_FEATURES = "run_feature_importance"
PERSONA_CACHE = "persona_cache_export"
LAST_RUN = "last_model_run"


def segment_audience(
    warehouse: Warehouse, features: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster, label and score the readers in ``features``, and log the run and its model.

    The feature store's model columns are updated only if the silhouette score meets the threshold.
    Per-reader results are always returned, with ``published`` indicating whether it was met.
    """
    start_time = time.monotonic()
    readers = filter_eligible(features, settings.clustering)
    clustering = fit_clustering(readers, settings.clustering)
    silhouette = _compute_silhouette(readers, clustering, settings.clustering)
    published = (
        silhouette is not None
        and float(silhouette) >= settings.clustering.min_silhouette
    )
    run_id = _next_run_id(warehouse)
    run = Run(
        run_id,
        clustering.algorithm,
        silhouette,
        clustering.scaler,
        clustering.centroids,
    )
    scored = Scorer(warehouse.spark, run, settings).model_columns(
        features, clustering.cluster_id()
    )

    with warehouse.atomic():
        flagged = project(scored, "*", published=literal(published))
        results = warehouse.replace(SEGMENTATION, flagged)
        if published:
            _upsert_model_results(warehouse, results)
        record = {
            "run_id": run_id,
            "started_at": settings.run_time,
            "status": "approved" if published else "rejected",
            "silhouette": silhouette,
            "runtime_seconds": round(time.monotonic() - start_time),
        }
        _log_run(warehouse, record, clustering, results)
        warehouse.set_note(LAST_RUN, {"run_id": run_id, "published": published})
    log.info("run %d is %s with silhouette %s", run_id, record["status"], silhouette)
    return results


def rescore_from_run(
    warehouse: Warehouse, run_id: int, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll back the feature store's model columns to an approved run, without refitting."""
    run = get_approved_run(warehouse.read(MODEL_RUNS.name), run_id)
    store = warehouse.read(FEATURE_STORE.name)
    scored = Scorer(warehouse.spark, run, settings).model_columns(store)
    with warehouse.atomic():
        results = warehouse.replace(RESCORED, project(scored, "*", run_id=f"{run_id}L"))
        _upsert_model_results(warehouse, results)
    return results


def export_persona_cache(
    warehouse: Warehouse, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the tenant's cache export with the stored personas, excluding erased readers."""
    store = apply_erasures(warehouse, warehouse.read(FEATURE_STORE.name), FEATURE_STORE)
    return warehouse.replace(
        PERSONA_CACHE, build_cache_entries(store, warehouse.tenant, settings)
    )


def _compute_silhouette(
    readers: DataFrame, clustering: Clustering, settings: ClusteringSettings
) -> Decimal | None:
    sample = draw_sample(readers, int(clustering.users.sum()), settings)
    points = scale_sample(sample, clustering.scaler)
    [mean] = mean_silhouettes(readers.sparkSession, points, [clustering.assign(points)])
    return (
        None
        if mean is None
        else Decimal(mean).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    )


def _next_run_id(warehouse: Warehouse) -> int:
    runs = warehouse.find(MODEL_RUNS.name)
    return (
        1
        if runs is None
        else runs.selectExpr("coalesce(max(run_id), 0) + 1").first()[0]
    )


def _upsert_model_results(warehouse: Warehouse, results: DataFrame) -> None:
    updates = results.selectExpr("user_id", *MODEL_COLUMNS)
    upsert_rows(warehouse, FEATURE_STORE.name, updates, partial(upsert, key="user_id"))


def _log_run(
    warehouse: Warehouse, record: dict, clustering: Clustering, results: DataFrame
) -> None:
    """Append the run record, fitted model, persona counts and feature importance to their logs."""
    spark = warehouse.spark
    run_id_expr = f"{record['run_id']}L AS run_id"
    # Z-scores have unit variance, so this is each feature's between-cluster variance ratio.
    explained = (
        clustering.users @ clustering.centroids**2 / max(clustering.users.sum(), 1)
    )
    importance = [
        {"feature": name, "importance": x} for name, x in zip(MODEL_FEATURES, explained)
    ]
    details = {
        FITTED_MODELS: clustering.to_frame(spark),
        RUN_PERSONAS: aggregate(results, "persona_label", users="count(*)"),
        RUN_FEATURES: from_records(
            spark, importance, "feature string, importance double"
        ),
    }
    logs = {name: df.selectExpr(run_id_expr, "*") for name, df in details.items()}
    logs[MODEL_RUNS.name] = from_records(
        spark, [clustering.to_record() | record], MODEL_RUNS.ddl
    )
    run_concurrently(spark, lambda name: warehouse.append(name, logs[name]), logs)
