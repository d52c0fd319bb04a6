"""Snapshot access: current rows per cell and date, one-date scans and scenario candidates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellplan.registry import FEATURE_NAMES, SNAPSHOT_COLUMNS


def _date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def current_rows(snapshot: DataFrame, key: tuple[str, ...] = ("cell_id", "feature_date"),
                 version_col: str = "created_at") -> DataFrame:
    """Keep the latest version of each key; exact copies collapse to one.

    ``max_by`` over a struct aggregates map-side first, so reloads and copies
    are merged before the shuffle and a hot key never lands whole in one task.
    """
    cols = [c for c in snapshot.columns]
    payload = [c for c in cols if c not in key]
    latest = snapshot.groupBy(*key).agg(
        F.max_by(F.struct(*[F.col(c) for c in payload]), F.col(version_col)).alias("_row"))
    return latest.select(*[F.col(k) for k in key], *[F.col(f"_row.{c}").alias(c) for c in payload]).select(*cols)


def snapshot_on(snapshot: DataFrame, feature_date, columns: tuple[str, ...] = SNAPSHOT_COLUMNS) -> DataFrame:
    """Current snapshot rows of exactly one feature date (equality, not as-of).

    The date filter reaches the Parquet scan; dedup groups by ``cell_id`` only so
    the result is hash-partitioned by cell for the operators that follow.
    """
    keep = list(dict.fromkeys(["cell_id", "feature_date", "created_at", *columns]))
    rows = snapshot.where(F.col("feature_date") == _date(feature_date)).select(*keep)
    return current_rows(rows, key=("cell_id",)).select(*columns)


def scenario_candidates(snapshot: DataFrame, run_date, market_id: str | None = None,
                        features: tuple[str, ...] = FEATURE_NAMES) -> DataFrame:
    """Cells eligible for build scenarios: current rows of the run date not under constraint.

    ``is_regulatory_constrained = false`` also drops NULL flags. ``market_id=None`` keeps all markets.
    ``features`` limits the columns read, since the dedup cannot prune fields afterwards.
    """
    keep = ("cell_id", "feature_date", "market_id", "is_regulatory_constrained",
            *[f for f in features if f != "is_regulatory_constrained"])
    rows = snapshot_on(snapshot, run_date, keep)
    rows = rows.where(F.col("is_regulatory_constrained") == F.lit(False))
    if market_id is not None:
        rows = rows.where(F.col("market_id") == F.lit(market_id))
    return rows.select("cell_id", "market_id", F.col("feature_date").alias("scenario_date"),
                       *[f for f in FEATURE_NAMES if f in features])
