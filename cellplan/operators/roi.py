"""Scores, uplift over baseline, revenue uplift, ROI, viability and ROI ranks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellplan.functions.numeric import round_half_away
from cellplan.operators.ranking import rank_desc_levels
from cellplan.operators.scenario import INTERVENTIONS, intervention_name

GAP_INCREASE = "gap_increase"
GAP_REDUCTION = "gap_reduction"


def stand_in_probability() -> Column:
    """Deterministic linear scorer used where no trained model is wanted.

    It rises as coverage improves; NULL when the fibre distance is NULL.
    """
    return (F.lit(0.5)
            + (F.coalesce(F.col("rsrp_median_dbm"), F.lit(-115.0)) + F.lit(100.0)) / F.lit(200.0)
            - F.coalesce(F.col("weak_signal_pct"), F.lit(1.0)) / F.lit(10.0)
            - F.coalesce(F.col("dist_nearest_tower_km"), F.lit(3.0)) / F.lit(50.0)
            - F.col("dist_nearest_fiber_km") / F.lit(100.0))


def opportunity_score(scored: DataFrame, prob_col: str = "predicted_gap_score") -> DataFrame:
    """coverage_opportunity_score = round(probability * 100, 1), half away from zero."""
    return scored.withColumn("coverage_opportunity_score",
                             round_half_away(F.col(prob_col) * F.lit(100.0), 1))


def roi_metrics(scored: DataFrame, direction: str = GAP_INCREASE,
                revenue_col: str = "revenue_per_km2") -> DataFrame:
    """Uplift against the cell's baseline row, annual revenue uplift and ROI.

    The baseline is the type-0 row of the same (cell_id, market_id, date); cells without
    one vanish. The window is keyed by cell, so when the input is already
    partitioned by cell (as scenario rows are) no shuffle is added.
    ``gap_reduction`` flips the sign: uplift = baseline - score.
    """
    w = Window.partitionBy("cell_id", "market_id", "scenario_date")
    is_base = F.col("intervention_type") == 0
    out = (scored
           .withColumn("_has_base", F.max(F.when(is_base, F.lit(1))).over(w))
           .withColumn("baseline_score", F.max(F.when(is_base, F.col("coverage_opportunity_score"))).over(w))
           .where(F.col("_has_base") == 1).drop("_has_base"))
    if direction == GAP_REDUCTION:
        uplift = F.col("baseline_score") - F.col("coverage_opportunity_score")
    else:
        uplift = F.col("coverage_opportunity_score") - F.col("baseline_score")
    annual = F.col("score_uplift") / F.lit(100.0) * F.col(revenue_col) * F.lit(12.0)
    return (out.withColumn("score_uplift", uplift)
               .withColumn("_annual", annual)
               .withColumn("predicted_annual_revenue_uplift_usd", round_half_away(F.col("_annual"), 2))
               .withColumn("roi_ratio", F.try_divide(F.col("_annual"),
                                                     F.when(F.col("capex_usd") != 0, F.col("capex_usd"))))
               .drop("_annual"))


def viable_interventions(roi: DataFrame, interventions=INTERVENTIONS) -> DataFrame:
    """Interventions (type > 0) whose uplift is positive, named by type."""
    return (roi.where((F.col("intervention_type") > 0) & (F.col("score_uplift") > 0))
               .withColumn("intervention_name", intervention_name(F.col("intervention_type"), interventions)))


def rank_roi(viable: DataFrame) -> DataFrame:
    """Add roi_rank_in_market and roi_rank_global (ties share a rank, NULL ROI last)."""
    return rank_desc_levels(viable, "roi_ratio", [("roi_rank_in_market", ("market_id",)), ("roi_rank_global", ())])
