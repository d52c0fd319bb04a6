"""Versions of a fitted classifier and which one is in use.

A store is a folder. Each model saved there is a version of its own; a table beside them lists every change of the version in
use. A reader follows the last line of that table, so it always finds a whole model, also while another one is being saved.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import SparkSession

from cellplan.sources.sinks import exists

LOG = "number long, version string, trained_on date, since timestamp"


def put_in_use(spark: SparkSession, model: GBTClassificationModel, store: str, trained_on: dt.date) -> str:
    """Save a model as a new version, make it the one in use and return its path."""
    version = uuid.uuid4().hex
    model.write().save(f"{store}/versions/{version}")
    last = max((r["number"] for r in history(spark, store)), default=-1)
    line = [(last + 1, version, trained_on, dt.datetime.now(dt.timezone.utc))]
    spark.createDataFrame(line, LOG).coalesce(1).write.mode("append").parquet(f"{store}/in_use")
    return f"{store}/versions/{version}"


def history(spark: SparkSession, store: str) -> list:
    """Every change of the version in use, oldest first."""
    if not exists(spark, f"{store}/in_use"):
        return []
    return sorted(spark.read.schema(LOG).parquet(f"{store}/in_use").collect(), key=lambda r: (r["number"], r["since"]))


def in_use(spark: SparkSession, store: str) -> str | None:
    """Path of the model in use, or None before the first one."""
    lines = history(spark, store)
    return f"{store}/versions/{lines[-1]['version']}" if lines else None
