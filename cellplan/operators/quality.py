"""Data-quality checks: registry contract per row, completeness and volume gates, freshness, reconciliation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellplan.registry import REQUIRED_COLUMNS
from cellplan.sources.ingest import blank

BLANK_CHECKED = ("cell_id", "market_id")


def contract_errors(required: tuple[str, ...] = REQUIRED_COLUMNS, blank_checked=BLANK_CHECKED) -> Column:
    """Array of '<name> is required but null' for each violated required column, in order."""
    checks = []
    for name in required:
        cond = blank(F.col(name)) if name in blank_checked else F.col(name).isNull()
        checks.append(F.when(cond, F.lit(f"{name} is required but null")))
    return F.array_compact(F.array(*checks))


def feature_contract_check(snapshot: DataFrame) -> DataFrame:
    """Every stored row (repeats included) with at least one required-column violation."""
    return (snapshot.select("cell_id", "feature_date", contract_errors().alias("errors"))
                    .where(F.size("errors") > 0))


def completeness_gate(current_on_date: DataFrame, feature_date, threshold: float = 0.95) -> DataFrame:
    """One-row report; passes when rows exist and RSRP and population are at least 95% complete.

    An empty date yields passed = false rather than an error.
    """
    if isinstance(feature_date, str):
        feature_date = dt.date.fromisoformat(feature_date)
    agg = current_on_date.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("cell_id").isNull()).alias("null_cell_count"),
        F.count_if(F.col("rsrp_median_dbm").isNull()).alias("null_rsrp_count"),
        F.count_if(F.col("pop_density_per_km2").isNull()).alias("null_pop_count"))
    n = F.col("row_count")
    rsrp = F.lit(1.0) - F.try_divide(F.col("null_rsrp_count").cast("double"), F.when(n > 0, n))
    pop = F.lit(1.0) - F.try_divide(F.col("null_pop_count").cast("double"), F.when(n > 0, n))
    return agg.select(
        F.lit(feature_date).alias("feature_date"), "row_count", "null_cell_count", "null_rsrp_count",
        "null_pop_count", rsrp.alias("rsrp_completeness"), pop.alias("pop_completeness"),
        ((n > 0) & F.coalesce(rsrp >= threshold, F.lit(False)) & F.coalesce(pop >= threshold, F.lit(False)))
        .alias("passed"))


def freshness_gate(latest_dates: DataFrame, as_of) -> DataFrame:
    """Given rows (domain, max_days, latest_date), pass a domain with data on or after as_of - max_days."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return latest_dates.select(
        "domain", F.col("max_days").cast("long").alias("max_days"), "latest_date",
        F.coalesce(F.col("latest_date") >= F.date_sub(F.lit(as_of), F.col("max_days").cast("int")),
                   F.lit(False)).alias("passed"))


def latest_date(df: DataFrame, domain: str, max_days: int, date_col: Column) -> DataFrame:
    """(domain, max_days, latest_date) of one input domain."""
    return df.agg(F.max(date_col).alias("latest_date")).select(
        F.lit(domain).alias("domain"), F.lit(max_days).cast("long").alias("max_days"), "latest_date")


def rowcount_reconcile(counts: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Given (domain, source_rows, curated_rows, rejected_rows), flag a gap above ``tolerance``."""
    gap = F.try_divide(F.abs(F.col("source_rows") - F.col("curated_rows") - F.col("rejected_rows")).cast("double"),
                       F.when(F.col("source_rows") != 0, F.col("source_rows")))
    return counts.select("domain", "source_rows", "curated_rows", "rejected_rows", gap.alias("gap_ratio"),
                         F.coalesce(gap <= tolerance, F.lit(False)).alias("passed"))
