"""How often each telemetry value occurs per cell and day, and the snapshot's radio features made from these counts.

Counts of several days add up, so exact quantiles of any span come from stored days without a look at the samples.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellplan.operators.rf_kpis import KPI_COLUMNS, WEAK_RSRP_DBM


def value_counts(samples_df: DataFrame) -> DataFrame:
    """(cell_id, event_date, measure, value, n) from samples with an event date.

    Every sample counts once under ``call_attempts`` and ``dropped_calls`` (NULL as 0), and under each radio measure that it has.
    """
    positive = F.when(F.col("throughput_mbps") > 0, F.col("throughput_mbps"))
    peak = F.coalesce(F.col("is_peak_hour"), F.lit(False))
    measures = {"rsrp_dbm": F.col("rsrp_dbm"), "sinr_db": F.col("sinr_db"), "cqi": F.col("cqi"),
                "peak_mbps": F.when(peak, positive), "offpeak_mbps": F.when(~peak, positive),
                "call_attempts": F.coalesce(F.col("call_attempts"), F.lit(0)),
                "dropped_calls": F.coalesce(F.col("dropped_calls"), F.lit(0))}
    pairs = F.array(*[F.struct(F.lit(name).alias("measure"), value.cast("double").alias("value")) for name, value in measures.items()])
    return (samples_df.select("cell_id", "event_date", F.inline(pairs)).where(F.col("value").isNotNull())
            .groupBy("cell_id", "event_date", "measure", "value").agg(F.count(F.lit(1)).alias("n")))


def lookback_features(counts: DataFrame, feature_date, days: int = 90) -> DataFrame:
    """The nine RF snapshot features per cell over the event dates in [feature_date - days, feature_date).

    A running total over the distinct values of a cell and measure tells which value stands at a rank.
    """
    day = dt.date.fromisoformat(feature_date) if isinstance(feature_date, str) else feature_date
    span = counts.where((F.col("event_date") >= F.lit(day - dt.timedelta(days=days))) & (F.col("event_date") < F.lit(day)))
    values = span.groupBy("cell_id", "measure", "value").agg(F.sum("n").alias("n"))
    group = Window.partitionBy("cell_id", "measure")
    ranked = values.withColumns({
        "upto": F.sum("n").over(group.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "total": F.sum("n").over(group)})

    def at(rank: str) -> Column:
        return F.min(F.when(F.col("upto") > F.expr(rank), F.col("value")))

    stats = ranked.groupBy("cell_id", "measure").agg(
        ((at("(total - 1) div 2") + at("total div 2")) / 2).alias("median"),
        at("total * 10 div 100").alias("p10"), at("total * 90 div 100").alias("p90"),
        F.sum(F.col("value") * F.col("n")).alias("sum"),
        (F.sum(F.when(F.col("value") < WEAK_RSRP_DBM, F.col("n")).otherwise(0)) / F.first("total")).alias("weak"))

    def of(measure: str, stat: str) -> Column:
        return F.max(F.when(F.col("measure") == measure, F.col(stat)))

    attempts = of("call_attempts", "sum")
    return stats.groupBy("cell_id").agg(
        of("rsrp_dbm", "median").alias("rsrp_median_dbm"), of("rsrp_dbm", "p10").alias("rsrp_p10_dbm"),
        of("rsrp_dbm", "p90").alias("rsrp_p90_dbm"), of("sinr_db", "median").alias("sinr_median_db"),
        of("sinr_db", "p10").alias("sinr_p10_db"), of("cqi", "median").alias("cqi_median"),
        of("rsrp_dbm", "weak").alias("weak_signal_pct"),
        F.when(attempts > 0, of("dropped_calls", "sum") / attempts).alias("dropped_call_rate"),
        F.try_divide(of("peak_mbps", "median"), of("offpeak_mbps", "median")).alias("throughput_degradation_ratio"),
    ).select("cell_id", F.lit(day).alias("feature_date"), *KPI_COLUMNS)
