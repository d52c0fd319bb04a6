"""Named Parquet tables under one dataset root (``<root>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellplan.session import prepare_session

TABLES = (
    "markets", "grid_cells", "cell_snapshot", "tower_export", "rf_messages",
    "subscriber_accounts", "geo_points", "terrain_samples", "constraint_cells",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazy scan of one input table; Catalyst prunes columns and pushes filters into it.

    All times are UTC: zone-less telemetry times, dates of timestamps and ISO stamps
    depend on the session zone, so the session is set to UTC before any job reads.
    """
    prepare_session(spark)
    return spark.read.parquet(table_path(root, name))
