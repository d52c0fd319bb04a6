"""Default run parameters of the weekly cycle (all overridable per call)."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import SparkSession

from cellplan.session import dataset_warehouse


@dataclass(frozen=True)
class RunConfig:
    run_date: dt.date = dt.date(2025, 3, 31)
    training_date: dt.date = dt.date(2025, 3, 24)
    baseline_date: dt.date = dt.date(2025, 3, 3)
    n_folds: int = 5
    min_recall: float = 0.70
    threshold: float = 0.40
    seed: int = 42


DEFAULTS = RunConfig()


def warehouse_for(spark: SparkSession, root: str) -> str:
    """Output folder for jobs over the input tables in ``root``."""
    return dataset_warehouse(spark, root)
