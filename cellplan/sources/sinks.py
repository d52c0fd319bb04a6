"""Parquet sinks that can be run again: append one load, replace one partition value, merge by key."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEAD_LETTER_COLUMNS = ("domain", "record", "error", "ingested_at")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table or folder has been written, on any file system that Spark can reach."""
    jvm = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(jvm)


def replace_value(df: DataFrame, path: str, partition_col: str, value, sort_within: tuple[str, ...] = ()) -> None:
    """Make ``df`` all that the table holds for one partition value, also when it is empty."""
    out = df.drop(partition_col)
    out = out.sortWithinPartitions(*sort_within) if sort_within else out
    out.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{path}/{partition_col}={value}")


def load_id(rows: DataFrame) -> str:
    """Identity of a load, from its rows in any order: the same rows sent again are the same load."""
    n, total = rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()
    return f"{n}_{int(total or 0) % (1 << 64):016x}"


def append_load(df: DataFrame, path: str, load: str) -> None:
    """Append one load to a table. Sending a load again replaces its own rows and no others."""
    replace_value(df, path, "load_id", load)


def upsert(df: DataFrame, path: str, current: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merge rows into a table of current rows and return it; ``current`` picks one row per key from old and new rows.

    Each merge is a new version beside the earlier ones, so a failed or repeated merge leaves readers a whole table.
    """
    spark, version = df.sparkSession, 0
    if exists(spark, path):
        version = 1 + max(r[0] for r in spark.read.option("mergeSchema", "true").parquet(path).select("version").distinct().collect())
        # Columns are matched by name: one that is new is NULL in old rows, one that is gone is NULL in new rows.
        df = spark.read.parquet(f"{path}/version={version - 1}").unionByName(df, allowMissingColumns=True)
    current(df).write.mode("overwrite").parquet(f"{path}/version={version}")
    return spark.read.parquet(f"{path}/version={version}")


def written_once(df: DataFrame, path: str, partition_col: str) -> DataFrame:
    """``df`` from storage: computed and written under ``path`` only if no finished copy lies there.

    Each attempt writes a folder of its own, so attempts that failed or run at the same time leave no half table to read.
    """
    spark = df.sparkSession
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    files = pattern.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())

    def finished() -> list[str]:
        return sorted(s.getPath().getParent().toString() for s in files.globStatus(pattern) or [])

    if not finished():
        df.write.partitionBy(partition_col).parquet(f"{path}/{uuid.uuid4().hex}")
    return spark.read.schema(df.schema).parquet(finished()[0])


def read_partition(spark: SparkSession, path: str, partition_col: str, value) -> DataFrame:
    """Read back one partition value of a table written by :func:`replace_partitions`."""
    return spark.read.parquet(path).where(F.col(partition_col) == F.lit(value))


def write_dead_letters(rejects: DataFrame, warehouse: str, domain: str, load: str) -> None:
    """Append one load's rejected records to the dead letters of its domain."""
    append_load(rejects.select(*DEAD_LETTER_COLUMNS[1:]), f"{warehouse}/dead_letter/domain={domain}", load)
