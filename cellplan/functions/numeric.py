"""Numeric column helpers that behave the same in every SQL engine we test against."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(col: Column, digits: int) -> Column:
    """Round half away from zero: sign(x) * floor(|x| * 10^d + 0.5) / 10^d (+0.0 turns -0.0 into 0.0)."""
    scale = float(10 ** digits)
    return F.signum(col) * F.floor(F.abs(col) * F.lit(scale) + F.lit(0.5)) / F.lit(scale) + F.lit(0.0)


def null_guarded_greatest(*cols: Column) -> Column:
    """GREATEST that returns NULL when any operand is NULL (Spark's own skips NULLs)."""
    any_null = None
    for c in cols:
        cond = c.isNull()
        any_null = cond if any_null is None else (any_null | cond)
    return F.when(any_null, F.lit(None).cast("double")).otherwise(F.greatest(*cols))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is NULL or 0."""
    return F.try_divide(num, F.when(den != 0, den))


def zero_safe_ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0 (precision/recall convention)."""
    return F.coalesce(F.try_divide(num.cast("double"), F.when(den != 0, den)), F.lit(0.0))


def with_one_row(df, one_row):
    """Attach the columns of a one-row DataFrame to every row (keyed broadcast join, no cartesian product)."""
    from pyspark.sql import functions as F
    return (df.withColumn("_one", F.lit(1))
              .join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one").drop("_one"))
