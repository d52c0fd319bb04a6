"""Monitoring: feature statistics and drift, opportunity-score distribution and drift, metric series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellplan.registry import MONITORED_FEATURES


def _d(value):
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def feature_stats(current_on_date: DataFrame, features=MONITORED_FEATURES) -> DataFrame:
    """One row per feature: non-NULL count, mean and sample standard deviation (one scan)."""
    aggs = []
    for f in features:
        aggs += [F.count(f).alias(f"{f}__n"), F.avg(f).alias(f"{f}__mean"), F.stddev_samp(f).alias(f"{f}__sd")]
    wide = current_on_date.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"{f}__n").cast("long").alias("n"),
                              F.col(f"{f}__mean").alias("mean"), F.col(f"{f}__sd").alias("stddev"))
                     for f in features])
    return wide.select(F.inline(rows))


def feature_drift(current_two_dates: DataFrame, run_date, baseline_date, features=MONITORED_FEATURES) -> DataFrame:
    """Mean shift in baseline standard deviations and NULL-rate change, both dates in one scan."""
    run, base = _d(run_date), _d(baseline_date)
    is_run = F.col("feature_date") == F.lit(run)
    is_base = F.col("feature_date") == F.lit(base)
    aggs = [F.count_if(is_run).alias("__n_run"), F.count_if(is_base).alias("__n_base")]
    for f in features:
        x = F.col(f)
        aggs += [F.avg(F.when(is_run, x)).alias(f"{f}__mr"), F.avg(F.when(is_base, x)).alias(f"{f}__mb"),
                 F.stddev_samp(F.when(is_base, x)).alias(f"{f}__sb"),
                 F.count_if(is_run & x.isNull()).alias(f"{f}__nr"), F.count_if(is_base & x.isNull()).alias(f"{f}__nb")]
    wide = current_two_dates.where(is_run | is_base).agg(*aggs)

    def rate(nulls, n):
        return F.try_divide(F.col(nulls).cast("double"), F.when(F.col(n) > 0, F.col(n)))

    rows = F.array(*[F.struct(
        F.lit(f).alias("feature"), F.col(f"{f}__mr").alias("mean_run"), F.col(f"{f}__mb").alias("mean_base"),
        F.col(f"{f}__sb").alias("std_base"),
        F.try_divide(F.col(f"{f}__mr") - F.col(f"{f}__mb"),
                     F.when(F.col(f"{f}__sb") != 0, F.col(f"{f}__sb"))).alias("mean_shift_sd"),
        rate(f"{f}__nr", "__n_run").alias("null_rate_run"), rate(f"{f}__nb", "__n_base").alias("null_rate_base"),
        (rate(f"{f}__nr", "__n_run") - rate(f"{f}__nb", "__n_base")).alias("null_rate_change"))
        for f in features])
    return wide.select(F.inline(rows))


def score_distribution(ranked: DataFrame, intervention_type: int = 1, accuracy: int = 10000) -> DataFrame:
    """Per market, for one intervention type: mean, sample stddev, approximate deciles and count."""
    rows = ranked.where(F.col("intervention_type") == intervention_type)
    return (rows.groupBy("market_id").agg(
        F.avg("coverage_opportunity_score").alias("mean_score"),
        F.stddev_samp("coverage_opportunity_score").alias("std_score"),
        F.percentile_approx("coverage_opportunity_score", [0.1, 0.5, 0.9], accuracy).alias("_q"),
        F.count(F.lit(1)).alias("n_cells"))
        .select("market_id", "mean_score", "std_score", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                F.col("_q")[2].alias("p90"), "n_cells"))


def score_drift(ranked_history: DataFrame, run_date, baseline_date, intervention_type: int = 1,
                alert_above: float = 10.0) -> DataFrame:
    """Absolute change of each market's mean score against the baseline date's ranked list."""
    run, base = _d(run_date), _d(baseline_date)
    rows = ranked_history.where((F.col("intervention_type") == intervention_type)
                                & F.col("scenario_date").isin(run, base))
    means = rows.groupBy("market_id").agg(
        F.avg(F.when(F.col("scenario_date") == F.lit(run), F.col("coverage_opportunity_score"))).alias("mean_run"),
        F.avg(F.when(F.col("scenario_date") == F.lit(base), F.col("coverage_opportunity_score"))).alias("baseline_mean"),
        F.count_if(F.col("scenario_date") == F.lit(run)).alias("_n_run"))
    drift = F.abs(F.col("mean_run") - F.col("baseline_mean"))
    return (means.where(F.col("_n_run") > 0)
                 .select("market_id", "mean_run", "baseline_mean", drift.alias("drift"),
                         F.coalesce(drift > alert_above, F.lit(False)).alias("alert")))


def monitoring_metrics(distribution: DataFrame, drift: DataFrame, stats: DataFrame, run_date) -> DataFrame:
    """Long metric series: per-market score metrics and drift, and per-feature means."""
    run = _d(run_date)
    per_market = distribution.select(
        "market_id", F.inline(F.array(
            F.struct(F.lit("score_mean").alias("metric_type"), F.col("mean_score").alias("value")),
            F.struct(F.lit("score_p50").alias("metric_type"), F.col("p50").alias("value")),
            F.struct(F.lit("n_scored_cells").alias("metric_type"), F.col("n_cells").cast("double").alias("value")))))
    drift_rows = drift.where(F.col("baseline_mean").isNotNull()).select(
        "market_id", F.lit("score_drift").alias("metric_type"), F.col("drift").alias("value"))
    market_rows = per_market.unionByName(drift_rows).select(
        "metric_type", F.lit("market_id").alias("label_key"), F.col("market_id").alias("label_value"), "value")
    feature_rows = stats.where(F.col("mean").isNotNull()).select(
        F.concat(F.lit("feature_mean/"), F.col("feature")).alias("metric_type"), F.lit("run_date").alias("label_key"),
        F.lit(run.isoformat()).alias("label_value"), F.col("mean").alias("value"))
    return market_rows.unionByName(feature_rows)
