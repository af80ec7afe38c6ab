"""Models stored in the run log: the scaler and centroids needed to score any audience."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import desc

from readerbase.modeling.scaling import DIMENSIONS, Scaler


@dataclass(frozen=True, eq=False)
class Run:
    """A model from the run log. A centroid's index is its cluster id."""

    run_id: int
    algorithm: str
    silhouette: Decimal | None
    scaler: Scaler
    centroids: np.ndarray

    @classmethod
    def from_row(cls, row: Row) -> Run:
        scaler = Scaler(np.array(row.scaler_mean), np.array(row.scaler_std))
        centroids = np.array(row.centroids).reshape(-1, DIMENSIONS)
        return cls(row.run_id, row.algorithm, row.silhouette, scaler, centroids)


# Placeholder for when the run log has no model, so that an empty result keeps its schema.
NO_RUN = Run(0, "", None, Scaler(*np.zeros((2, DIMENSIONS))), np.empty((0, DIMENSIONS)))


def get_approved_runs(run_log: DataFrame, limit: int) -> list[Run]:
    """Return up to ``limit`` of the latest approved runs, newest first."""
    latest_rows = (
        run_log.filter("status = 'approved'").orderBy(desc("run_id")).take(limit)
    )
    return [Run.from_row(row) for row in latest_rows]


def get_approved_run(run_log: DataFrame, run_id: int) -> Run:
    """Return the approved run with this id, or raise ``LookupError`` if there is none."""
    runs = get_approved_runs(run_log.filter(f"run_id = {run_id:d}"), 1)
    if not runs:
        raise LookupError(f"the log has no approved run {run_id}")
    return runs[0]
