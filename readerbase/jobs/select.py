"""Model selection: choose the algorithm and number of clusters for the weekly run.

Log rows from one evaluation share a ``sweep`` ID, a hash of its feature revision and settings.
"""

from __future__ import annotations

import hashlib
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from readerbase.functions import literal
from readerbase.jobs import segment
from readerbase.modeling.density import discover_k
from readerbase.modeling.scaling import filter_eligible
from readerbase.modeling.selection import (
    CANDIDATE_SCHEMA,
    evaluate_candidates,
    rank_candidates,
)
from readerbase.operators.frames import from_records, project
from readerbase.settings import DEFAULTS, Settings
from readerbase.sources.store_schema import FEATURE_STORE, MODEL_COLUMNS
from readerbase.sources.warehouse import Warehouse

MODEL_CANDIDATES = "model_candidates"
DISCOVERED_GROUPS = "discovered_groups"
SELECTED_MODEL = "selected_model"
DEPLOYMENT = "deployment"


def evaluate_and_deploy(
    warehouse: Warehouse, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the natural cluster count, rank the candidates and segment with the best one.

    Returns the output of ``segment_audience`` plus ``discovered_k`` and the selected model's ``k``,
    ``composite`` and ``acceptable``, or an empty result if there is no candidate. Fitting is
    deterministic, so the deployed model matches the selected candidate's best fit. A restart skips
    completed stages.
    """

    def current_state() -> list:
        return [
            _compute_sweep_id(warehouse, settings),
            repr(settings),
            warehouse.note(segment.LAST_RUN),
        ]

    deployment = warehouse.note(DEPLOYMENT)
    if not deployment or deployment["situation"] != current_state():
        discovery = {
            "discovered_k": discover_groups(warehouse, settings).first().natural_k
        }
        best = select_model(warehouse, settings).filter("selected").first()
        store = warehouse.read(FEATURE_STORE.name)
        if best is None:
            flags = {"is_cold_start": "false", "published": "false"}
            return _add_selection_columns(
                project(store.limit(0), "user_id", *MODEL_COLUMNS, **flags), discovery
            )
        with warehouse.atomic():
            segment.segment_audience(
                warehouse, store, with_selected_model(warehouse, settings)
            )
            deployment = {
                "situation": current_state(),
                "choice": discovery | best.asDict(),
            }
            warehouse.set_note(DEPLOYMENT, deployment)
    return _add_selection_columns(
        warehouse.read(segment.SEGMENTATION), deployment["choice"]
    )


def discover_groups(warehouse: Warehouse, settings: Settings = DEFAULTS) -> DataFrame:
    """Run ``discover_k`` on the stored features once per sweep, then log and return the result."""
    sweep_sql = literal(_compute_sweep_id(warehouse, settings))
    history = warehouse.find(DISCOVERED_GROUPS)
    if history is None or history.filter(f"sweep = {sweep_sql}").isEmpty():
        readers = filter_eligible(
            warehouse.read(FEATURE_STORE.name), settings.clustering
        )
        discovery = discover_k(readers, settings.clustering)
        warehouse.append(DISCOVERED_GROUPS, project(discovery, "*", sweep=sweep_sql))
    return (
        warehouse.read(DISCOVERED_GROUPS).filter(f"sweep = {sweep_sql}").drop("sweep")
    )


def select_model(warehouse: Warehouse, settings: Settings = DEFAULTS) -> DataFrame:
    """Evaluate every candidate on the stored features, rank them, and save the best one.

    Metrics are logged as each algorithm finishes. If the features and fit settings are unchanged,
    a restart or a wider search range fits only the candidates that have not been logged yet.
    """
    clustering = settings.clustering
    sweep_id = _compute_sweep_id(warehouse, settings)
    k_values = range(clustering.k_min, clustering.k_max + 1)
    grid = [
        (algorithm, k)
        for algorithm in clustering.candidate_algorithms
        for k in k_values
    ]

    def read_logged_candidates() -> DataFrame:
        candidates = warehouse.find(MODEL_CANDIDATES)
        if candidates is None:
            return from_records(warehouse.spark, [], CANDIDATE_SCHEMA)
        in_grid = " OR ".join(
            f"algorithm = {literal(name)} AND k = {k}" for name, k in grid
        )
        return candidates.filter(f"sweep = '{sweep_id}' AND ({in_grid})").drop("sweep")

    evaluated = {(row.algorithm, row.k) for row in read_logged_candidates().collect()}
    missing = {
        algorithm: [k for k in k_values if (algorithm, k) not in evaluated]
        for algorithm in clustering.candidate_algorithms
    }
    if any(missing.values()):
        readers = filter_eligible(warehouse.read(FEATURE_STORE.name), clustering)
        for metrics in evaluate_candidates(readers, missing, settings):
            warehouse.append(
                MODEL_CANDIDATES, project(metrics, "*", sweep=literal(sweep_id))
            )

    ranked = rank_candidates(read_logged_candidates(), clustering)
    if best := ranked.filter("selected").first():
        warehouse.set_note(
            SELECTED_MODEL, {"algorithm": best.algorithm, "clusters": best.k}
        )
    return ranked


def with_selected_model(warehouse: Warehouse, settings: Settings) -> Settings:
    """Return ``settings`` with the tenant's saved model selection applied, if there is one."""
    choice = warehouse.note(SELECTED_MODEL) or {}
    return replace(settings, clustering=replace(settings.clustering, **choice))


def _compute_sweep_id(warehouse: Warehouse, settings: Settings) -> str:
    """Hash the inputs that determine a candidate's metrics."""
    clustering = settings.clustering
    personas = settings.personas
    inputs = (
        warehouse.revision(FEATURE_STORE.name),
        (clustering.min_sessions, clustering.seeds, clustering.silhouette_sample),
        (clustering.anchors, clustering.settled_share, clustering.settled_gain),
        (clustering.anchors_per_group, clustering.min_cluster_share),
        (personas.naming_rules, personas.dominant_features),
    )
    return hashlib.sha256(repr(inputs).encode()).hexdigest()[:16]


def _add_selection_columns(results: DataFrame, choice: dict) -> DataFrame:
    types = {
        "discovered_k": "int",
        "k": "int",
        "composite": "double",
        "acceptable": "boolean",
    }
    columns = {name: lit(choice.get(name)).cast(dtype) for name, dtype in types.items()}
    return results.withColumns(columns)
