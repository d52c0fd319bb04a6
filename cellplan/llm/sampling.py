"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, parts: int) -> Column:
    """Fold 0 to parts - 1 of a row, from the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string")) % parts


def balanced_sample(rows: DataFrame, label: str, key: str, most: int, most_labels: int = 100) -> DataFrame:
    """About ``most`` rows in total, as even over the labels as their counts allow, picked by a hash of the key.

    Rows without a label are left out, and so are all but the ``most_labels`` commonest labels.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().orderBy(F.desc("count"), label).limit(most_labels).collect()
    if not counts:
        return rows.limit(0)
    share = F.create_map(*[F.lit(x) for r in counts for x in (r[0], most / len(counts) / r["count"])])
    return rows.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) < share[F.col(label)] * (1 << 30))
