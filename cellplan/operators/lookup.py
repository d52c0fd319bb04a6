"""Planner lookups for many cells at once: latest score, top attributions, explanations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ISO_UTC = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def latest_cell_score(baseline_scores: DataFrame, scored_at: Column | None = None) -> DataFrame:
    """Newest baseline score per cell, from rows (cell_id, market_id, scenario_date, coverage_opportunity_score).

    ``max_by`` aggregates map-side, so a cell with many dates never needs a sort.
    """
    stamp = scored_at if scored_at is not None else F.current_timestamp()
    latest = baseline_scores.groupBy("cell_id").agg(
        F.max_by(F.struct("market_id", "scenario_date", "coverage_opportunity_score"), F.col("scenario_date"))
        .alias("_r"))
    return latest.select("cell_id", "_r.market_id", "_r.scenario_date", "_r.coverage_opportunity_score",
                         F.date_format(stamp, ISO_UTC).alias("scored_at"))


def top_attributions(shap: DataFrame, k: int = 10) -> DataFrame:
    """Per cell, the k features with the largest |shap_value| (ties by feature name), sign kept.

    A cell has a fixed number of attribution rows (one per feature), so the
    per-cell window is bounded; Spark plans it with a group limit.
    """
    w = Window.partitionBy("cell_id").orderBy(F.abs(F.col("shap_value")).desc(), F.col("feature_name").asc())
    return (shap.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= k)
                .select("cell_id", "rank", "feature_name", "shap_value"))


def cell_explanation(scores: DataFrame, top: DataFrame) -> DataFrame:
    """Scores with the top attributions nested as an ordered list (empty when none)."""
    nested = top.groupBy("cell_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "feature_name", "shap_value"))).alias("_top"))
    return (scores.join(nested, "cell_id", "left")
                  .select("cell_id", "market_id", "coverage_opportunity_score", "scored_at",
                          F.coalesce(F.transform("_top", lambda x: F.struct(
                              x["feature_name"].alias("feature_name"), x["shap_value"].alias("shap_value"))),
                              F.array().cast("array<struct<feature_name:string,shap_value:double>>"))
                          .alias("top_shap_features")))
