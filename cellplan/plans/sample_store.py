"""Telemetry read once: messages, their valid samples kept by event date, and value counts per cell and day.

Messages are decoded once for each state of their files; jobs then read only the dates and columns that they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellplan.operators.value_counts import value_counts
from cellplan.plans.config import warehouse_for
from cellplan.session import prepare_session
from cellplan.sources import telemetry as T
from cellplan.sources.sinks import load_id, written_once
from cellplan.sources.tables import read_table, table_path


def messages(spark: SparkSession, root: str) -> DataFrame:
    """The message table, spread over all cores when its files give fewer scan partitions.

    Large inputs arrive as many files and are scanned in parallel as they are; a
    small input in one row group would otherwise decode in a single task.
    """
    df = read_table(spark, root, "rf_messages").select("message_id", "publish_ts", "payload")
    parallelism = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        df = df.repartition(parallelism)
    return df


def samples(spark: SparkSession, root: str) -> DataFrame:
    """Typed valid samples, decoded from the messages."""
    return T.valid_samples(messages(spark, root))


def _files_id(spark: SparkSession, root: str) -> str:
    """Identity of the message files by path, size and time; only their listing is read."""
    prepare_session(spark)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(root, "rf_messages"))
    return load_id(files.select("path", "length", "modificationTime"))


def stored_samples(spark: SparkSession, root: str) -> DataFrame:
    """Valid samples with their ``event_date`` (UTC), the column by which they are stored."""
    dated = samples(spark, root).withColumn("event_date", F.to_date("event_ts"))
    return written_once(dated, f"{warehouse_for(spark, root)}/rf_samples/{_files_id(spark, root)}", "event_date")


def stored_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Value counts of all samples, stored by event date."""
    counts = value_counts(stored_samples(spark, root))
    return written_once(counts, f"{warehouse_for(spark, root)}/rf_value_counts/{_files_id(spark, root)}", "event_date")
