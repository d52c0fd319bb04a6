"""Session helpers: a tuned SparkSession plus warehouse and checkpoint locations.

Jobs never pick machine-local folders. Output tables live under the
warehouse (``cellplan.warehouse.dir`` if set, else ``spark.sql.warehouse.dir``)
and lineage is cut in the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Level-by-level checkpoints are only needed while a job runs.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Window state of the telemetry stream grows with sectors x open windows; keep it off-heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "cellplan",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the settings the jobs rely on (UTC, AQE, dynamic overwrite)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job needs on an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return spark


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for the tables this library writes."""
    root = spark.conf.get("cellplan.warehouse.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        root = root.rstrip("/") + "/cellplan"
    return root


def dataset_warehouse(spark: SparkSession, source_root: str) -> str:
    """Warehouse folder for one input dataset, so runs over different inputs never mix."""
    tag = hashlib.sha1(source_root.rstrip("/").encode()).hexdigest()[:12]
    return f"{warehouse_root(spark)}/{tag}"


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared checkpoint folder: the session's setting, or one under the warehouse if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = warehouse_root(spark).rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured
