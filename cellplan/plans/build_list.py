"""Ranked build list: snapshot -> candidates -> scenarios -> scores -> ROI -> ranks.

The flagship job answers "which builds give the best return in each market?".
Plan shape: one date-pruned snapshot scan, one shuffle by cell (dedup), a
generator for the five scenario rows, a cell-keyed window for the baseline
(reusing that shuffle) and the bucketed ROI ranks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellplan.operators import roi as R
from cellplan.operators.scenario import RANKING_INPUTS, scenario_features
from cellplan.operators.snapshot import scenario_candidates, snapshot_on
from cellplan.plans.config import DEFAULTS, warehouse_for
from cellplan.registry import SNAPSHOT_COLUMNS
from cellplan.sources.sinks import read_partition, replace_value
from cellplan.sources.tables import read_table

RANKED_COLUMNS = (
    "cell_id", "market_id", "scenario_date", "intervention_type", "intervention_name", "capex_usd",
    "baseline_score", "coverage_opportunity_score", "score_uplift", "predicted_annual_revenue_uplift_usd",
    "roi_ratio", "roi_rank_in_market", "roi_rank_global", "scored_at",
)
ROI_COLUMNS = (
    "cell_id", "market_id", "scenario_date", "intervention_type", "capex_usd", "baseline_score",
    "coverage_opportunity_score", "score_uplift", "predicted_annual_revenue_uplift_usd", "roi_ratio",
)
SCORE_COLUMNS = ("cell_id", "market_id", "scenario_date", "intervention_type", "capex_usd", "predicted_gap_score")


def stand_in_scores(scenarios: DataFrame) -> DataFrame:
    """Score scenario rows with the deterministic stand-in scorer (keeps all columns)."""
    return scenarios.withColumn("predicted_gap_score", R.stand_in_probability())


def roi_table(scored: DataFrame, direction: str = R.GAP_INCREASE, score_col: str = "predicted_gap_score",
              score_transform=None) -> DataFrame:
    """Opportunity score then ROI metrics; ``score_transform`` maps the probability first (e.g. 1 - p)."""
    prob = F.col(score_col) if score_transform is None else score_transform(F.col(score_col))
    return R.roi_metrics(R.opportunity_score(scored.withColumn("_p", prob), "_p").drop("_p"), direction)


def build_ranked_list(scored: DataFrame, run_ts: Column | None = None, direction: str = R.GAP_INCREASE,
                      score_transform=None) -> DataFrame:
    """Viable, ranked builds from scored scenario rows (which must carry revenue_per_km2)."""
    viable = R.viable_interventions(roi_table(scored, direction, score_transform=score_transform))
    ranked = R.rank_roi(viable)
    stamp = run_ts if run_ts is not None else F.current_timestamp()
    return ranked.withColumn("scored_at", stamp).select(*RANKED_COLUMNS)


def ranked_build_list_job(snapshot: DataFrame, warehouse: str, run_date, market_id: str | None = None,
                          run_ts: Column | None = None) -> DataFrame:
    """Write the run date's scenario rows and ranked list (replacing that date) and return the list.

    A list of one market is only returned: the stored lists always hold all markets of their date.
    """
    spark = snapshot.sparkSession
    ranking_input = scenario_features(scenario_candidates(snapshot, run_date, market_id, RANKING_INPUTS))
    ranked = build_ranked_list(stand_in_scores(ranking_input), run_ts)
    if market_id is not None:
        return ranked
    day = _as_date(run_date)
    replace_value(scenario_features(scenario_candidates(snapshot, run_date)), f"{warehouse}/scenario_features", "scenario_date", day,
                  sort_within=("market_id", "cell_id"))
    replace_value(ranked, f"{warehouse}/ranked_build_list", "scenario_date", day, sort_within=("market_id", "roi_rank_in_market"))
    return read_partition(spark, f"{warehouse}/ranked_build_list", "scenario_date",
                          _as_date(run_date)).select(*RANKED_COLUMNS)


def ranked_list(ranked: DataFrame, market_id: str, top_n: int = 100, intervention_type: int | None = None,
                min_roi: float | None = None) -> DataFrame:
    """Top builds of one market in stored rank order; ``None`` filters are off, 0 is a real value."""
    if not 1 <= top_n <= 1000:
        raise ValueError("top_n must be between 1 and 1000")
    rows = ranked.where(F.col("market_id") == market_id)
    if intervention_type is not None:
        rows = rows.where(F.col("intervention_type") == intervention_type)
    if min_roi is not None:
        rows = rows.where(F.col("roi_ratio") >= F.lit(float(min_roi)))
    return (rows.orderBy("roi_rank_in_market", "cell_id", "intervention_type").limit(top_n)
                .select("cell_id", "market_id", "intervention_name", "coverage_opportunity_score", "score_uplift",
                        "predicted_annual_revenue_uplift_usd", "roi_ratio", "roi_rank_in_market", "capex_usd"))


def output_volume_gate(ranked: DataFrame, run_date, min_rows: int = 1000) -> DataFrame:
    """One row: the run's ranked row count and whether it exceeds ``min_rows``."""
    return (ranked.agg(F.count(F.lit(1)).alias("ranked_rows"))
                  .select(F.lit(_as_date(run_date)).alias("run_date"), "ranked_rows",
                          (F.col("ranked_rows") > min_rows).alias("passed")))


def _as_date(value) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


# ---- jobs over an input folder -------------------------------------------------------------


def _snapshot(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cell_snapshot")


def run_snapshot_scan(spark: SparkSession, root: str, feature_date=DEFAULTS.run_date) -> DataFrame:
    """One feature date of the snapshot, one current row per cell, all 40 columns."""
    return snapshot_on(_snapshot(spark, root), feature_date, SNAPSHOT_COLUMNS)


def run_scenario_candidates(spark: SparkSession, root: str, run_date=DEFAULTS.run_date,
                            market_id: str | None = None) -> DataFrame:
    """Current, unconstrained cells of the run date."""
    return scenario_candidates(_snapshot(spark, root), run_date, market_id).select(
        "cell_id", "market_id", "scenario_date", *[c for c in SNAPSHOT_COLUMNS[4:37]])


def run_scenario_features(spark: SparkSession, root: str, run_date=DEFAULTS.run_date) -> DataFrame:
    """Five scenario rows per candidate cell (baseline plus four builds)."""
    return scenario_features(scenario_candidates(_snapshot(spark, root), run_date))


def run_opportunity_score(spark: SparkSession, root: str, run_date=DEFAULTS.run_date) -> DataFrame:
    """Stand-in gap probability and opportunity score per scenario row."""
    scored = stand_in_scores(scenario_features(scenario_candidates(_snapshot(spark, root), run_date,
                                                                   features=RANKING_INPUTS)))
    return R.opportunity_score(scored).select(*SCORE_COLUMNS, "coverage_opportunity_score")


def run_roi_metrics(spark: SparkSession, root: str, run_date=DEFAULTS.run_date) -> DataFrame:
    """Uplift, annual revenue uplift and ROI for every scenario row with a baseline."""
    scored = _scored(spark, root, run_date)
    return roi_table(scored).select(*ROI_COLUMNS)


def run_viable_interventions(spark: SparkSession, root: str, run_date=DEFAULTS.run_date) -> DataFrame:
    """Named interventions whose score uplift is positive."""
    scored = _scored(spark, root, run_date)
    viable = R.viable_interventions(roi_table(scored))
    cols = list(ROI_COLUMNS)
    cols.insert(4, "intervention_name")
    return viable.select(*cols)


def _scored(spark: SparkSession, root: str, run_date) -> DataFrame:
    """Stand-in scores of the run date's scenario rows, reading only the columns ranking needs."""
    return stand_in_scores(scenario_features(scenario_candidates(_snapshot(spark, root), run_date,
                                                                 features=RANKING_INPUTS)))


def viable_builds(spark: SparkSession, root: str, run_date) -> DataFrame:
    """Viable builds of a run date with their ROI metrics, not yet ranked."""
    return R.viable_interventions(roi_table(_scored(spark, root, run_date)))


def run_roi_rank_market(spark: SparkSession, root: str, run_date=DEFAULTS.run_date) -> DataFrame:
    """ROI rank of each viable build within its market."""
    from cellplan.operators.ranking import rank_desc
    ranked = rank_desc(viable_builds(spark, root, run_date), "roi_ratio", ("market_id",), "roi_rank_in_market")
    return ranked.select("cell_id", "market_id", "intervention_type", "roi_ratio", "roi_rank_in_market")


def run_roi_rank_global(spark: SparkSession, root: str, run_date=DEFAULTS.run_date) -> DataFrame:
    """ROI rank of each viable build across all markets."""
    from cellplan.operators.ranking import rank_desc
    ranked = rank_desc(viable_builds(spark, root, run_date), "roi_ratio", (), "roi_rank_global")
    return ranked.select("cell_id", "market_id", "intervention_type", "roi_ratio", "roi_rank_global")


def run_ranked_build_list(spark: SparkSession, root: str, run_date=DEFAULTS.run_date,
                          market_id: str | None = None) -> DataFrame:
    """Flagship: write and return the run date's ranked build list."""
    return ranked_build_list_job(_snapshot(spark, root), warehouse_for(spark, root), run_date, market_id)


def stand_in_ranked_list(spark: SparkSession, root: str, run_date=DEFAULTS.run_date) -> DataFrame:
    """The run date's ranked list by the stand-in scorer, from the snapshot, whatever lists are stored."""
    return build_ranked_list(_scored(spark, root, run_date))


def run_ranked_list(spark: SparkSession, root: str, market_id: str = "kestrel", top_n: int = 100,
                    intervention_type: int | None = None, min_roi: float | None = None,
                    run_date=DEFAULTS.run_date) -> DataFrame:
    """Top builds of one market from the run date's ranked list."""
    return ranked_list(stand_in_ranked_list(spark, root, run_date), market_id, top_n, intervention_type, min_roi)


def run_output_volume_gate(spark: SparkSession, root: str, run_date=DEFAULTS.run_date) -> DataFrame:
    """Check that the run's ranked list has more than 1000 rows."""
    return output_volume_gate(stand_in_ranked_list(spark, root, run_date), run_date)


# ---- reference SQL (DuckDB dialect) ----------------------------------------------------------

CURRENT_SNAPSHOT_SQL = """
current_snapshot AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY cell_id, feature_date ORDER BY created_at DESC) AS rn
    FROM cell_snapshot) WHERE rn = 1
)"""

STAND_IN_P_SQL = ("(0.5e0 + (coalesce(rsrp_median_dbm, -115e0) + 100e0) / 200e0 - coalesce(weak_signal_pct, 1e0) / 10e0"
                  " - coalesce(dist_nearest_tower_km, 3e0) / 50e0 - dist_nearest_fiber_km / 100e0)")


def _round_sql(expr: str, digits: int) -> str:
    scale = f"{10 ** digits}e0"
    return f"(sign({expr}) * floor(abs({expr}) * {scale} + 0.5e0) / {scale} + 0e0)"


def _gmax(a: str, b: str) -> str:
    return f"(CASE WHEN ({a}) IS NULL OR ({b}) IS NULL THEN NULL ELSE greatest({a}, {b}) END)"


_FEATURES_SQL = """dist_nearest_tower_km, dist_nearest_competitor_km, dist_nearest_road_km, dist_nearest_residential_km,
  dist_nearest_fiber_km, pop_density_per_km2, subscriber_density_per_km2, building_density_per_km2, tower_density_5km,
  competitor_density_5km, rsrp_median_dbm, rsrp_p10_dbm, rsrp_p90_dbm, sinr_median_db, sinr_p10_db, cqi_median,
  weak_signal_pct, dropped_call_rate, throughput_degradation_ratio, revenue_per_km2, churn_rate, complaint_rate_per_1k,
  nps_promoter_pct, nps_detractor_pct, arpu_tier, sim_coverage_radius_km, sim_pop_reach, sim_interference_delta,
  terrain_elevation_m, terrain_slope_deg, urban_clutter_index, is_regulatory_constrained, has_coverage_hole"""

_R = "coalesce(c.rsrp_median_dbm, -115e0)"
_W = "coalesce(c.weak_signal_pct, 1e0)"

SCENARIO_CTES_SQL = f"""WITH {CURRENT_SNAPSHOT_SQL},
candidates AS (
  SELECT cell_id, market_id, feature_date AS scenario_date, {_FEATURES_SQL}
  FROM current_snapshot WHERE feature_date = DATE '2025-03-31' AND is_regulatory_constrained = FALSE
),
options AS (
  SELECT * FROM (VALUES (0, 0e0), (1, 350000e0), (2, 45000e0), (3, 80000e0), (4, 120000e0)) AS t(intervention_type, capex_usd)
),
scenarios AS (
  SELECT c.cell_id, c.market_id, c.scenario_date, CAST(o.intervention_type AS BIGINT) AS intervention_type, o.capex_usd,
    CASE o.intervention_type WHEN 1 THEN {_gmax('c.dist_nearest_tower_km - c.sim_coverage_radius_km', '0.1e0')}
      WHEN 2 THEN {_gmax('c.dist_nearest_tower_km - 0.3e0', '0.05e0')} ELSE c.dist_nearest_tower_km END AS dist_nearest_tower_km,
    c.dist_nearest_competitor_km, c.dist_nearest_road_km, c.dist_nearest_residential_km,
    CASE o.intervention_type WHEN 4 THEN {_gmax('c.dist_nearest_fiber_km - 1e0', '0.1e0')} ELSE c.dist_nearest_fiber_km END
      AS dist_nearest_fiber_km,
    c.pop_density_per_km2, c.subscriber_density_per_km2, c.building_density_per_km2,
    CASE o.intervention_type WHEN 1 THEN c.tower_density_5km + 1e0 WHEN 2 THEN c.tower_density_5km + 0.5e0
      ELSE c.tower_density_5km END AS tower_density_5km,
    c.competitor_density_5km,
    CASE o.intervention_type WHEN 1 THEN {_R} + 10e0 WHEN 2 THEN {_R} + 6e0 WHEN 3 THEN {_R} + 3e0
      ELSE c.rsrp_median_dbm END AS rsrp_median_dbm,
    c.rsrp_p10_dbm, c.rsrp_p90_dbm, c.sinr_median_db, c.sinr_p10_db, c.cqi_median,
    CASE o.intervention_type WHEN 1 THEN {_gmax(_W + ' - 0.6e0', '0e0')} WHEN 2 THEN {_gmax(_W + ' - 0.4e0', '0e0')}
      WHEN 3 THEN {_gmax(_W + ' - 0.2e0', '0e0')} ELSE c.weak_signal_pct END AS weak_signal_pct,
    c.dropped_call_rate, c.throughput_degradation_ratio, c.revenue_per_km2, c.churn_rate, c.complaint_rate_per_1k,
    c.nps_promoter_pct, c.nps_detractor_pct, c.arpu_tier, c.sim_coverage_radius_km, c.sim_pop_reach,
    c.sim_interference_delta, c.terrain_elevation_m, c.terrain_slope_deg, c.urban_clutter_index,
    c.is_regulatory_constrained, c.has_coverage_hole
  FROM candidates c CROSS JOIN options o
),
scores AS (
  SELECT cell_id, market_id, scenario_date, intervention_type, capex_usd, revenue_per_km2,
    {STAND_IN_P_SQL} AS predicted_gap_score,
    {_round_sql(STAND_IN_P_SQL + ' * 100e0', 1)} AS coverage_opportunity_score
  FROM scenarios
),
roi AS (
  SELECT s.cell_id, s.market_id, s.scenario_date, s.intervention_type, s.capex_usd, b.coverage_opportunity_score AS baseline_score,
    s.coverage_opportunity_score, s.coverage_opportunity_score - b.coverage_opportunity_score AS score_uplift,
    (s.coverage_opportunity_score - b.coverage_opportunity_score) / 100e0 * s.revenue_per_km2 * 12e0 AS annual
  FROM scores s JOIN scores b ON s.cell_id = b.cell_id AND s.market_id = b.market_id AND b.intervention_type = 0
),
viable AS (
  SELECT cell_id, market_id, scenario_date, intervention_type,
    CASE intervention_type WHEN 1 THEN 'macro_tower' WHEN 2 THEN 'small_cell' WHEN 3 THEN 'spectrum_upgrade'
      WHEN 4 THEN 'fiber_backhaul' END AS intervention_name,
    capex_usd, baseline_score, coverage_opportunity_score, score_uplift,
    {_round_sql('annual', 2)} AS predicted_annual_revenue_uplift_usd, annual / nullif(capex_usd, 0e0) AS roi_ratio
  FROM roi WHERE intervention_type > 0 AND score_uplift > 0
)"""

SNAPSHOT_SCAN_SQL = f"""WITH {CURRENT_SNAPSHOT_SQL}
SELECT * FROM current_snapshot WHERE feature_date = DATE '2025-03-31'"""

SCENARIO_CANDIDATES_SQL = SCENARIO_CTES_SQL + "\nSELECT * FROM candidates"

SCENARIO_FEATURES_SQL = SCENARIO_CTES_SQL + "\nSELECT * FROM scenarios"

OPPORTUNITY_SCORE_SQL = SCENARIO_CTES_SQL + """
SELECT cell_id, market_id, scenario_date, intervention_type, capex_usd, predicted_gap_score, coverage_opportunity_score
FROM scores"""

ROI_METRICS_SQL = SCENARIO_CTES_SQL + f"""
SELECT cell_id, market_id, scenario_date, intervention_type, capex_usd, baseline_score, coverage_opportunity_score,
  score_uplift, {_round_sql('annual', 2)} AS predicted_annual_revenue_uplift_usd, annual / nullif(capex_usd, 0e0) AS roi_ratio
FROM roi"""

VIABLE_INTERVENTIONS_SQL = SCENARIO_CTES_SQL + "\nSELECT * FROM viable"

ROI_RANK_MARKET_SQL = SCENARIO_CTES_SQL + """
SELECT cell_id, market_id, intervention_type, roi_ratio,
  rank() OVER (PARTITION BY market_id ORDER BY roi_ratio DESC NULLS LAST) AS roi_rank_in_market
FROM viable"""

ROI_RANK_GLOBAL_SQL = SCENARIO_CTES_SQL + """
SELECT cell_id, market_id, intervention_type, roi_ratio,
  rank() OVER (ORDER BY roi_ratio DESC NULLS LAST) AS roi_rank_global
FROM viable"""

RANKED_BUILD_LIST_NO_STAMP_SQL = SCENARIO_CTES_SQL + """
SELECT *, rank() OVER (PARTITION BY market_id ORDER BY roi_ratio DESC NULLS LAST) AS roi_rank_in_market,
  rank() OVER (ORDER BY roi_ratio DESC NULLS LAST) AS roi_rank_global
FROM viable"""

RANKED_LIST_SQL = SCENARIO_CTES_SQL + """,
ranked AS (
  SELECT *, rank() OVER (PARTITION BY market_id ORDER BY roi_ratio DESC NULLS LAST) AS roi_rank_in_market FROM viable
)
SELECT cell_id, market_id, intervention_name, coverage_opportunity_score, score_uplift,
  predicted_annual_revenue_uplift_usd, roi_ratio, roi_rank_in_market, capex_usd
FROM ranked WHERE market_id = 'kestrel'
ORDER BY roi_rank_in_market, cell_id, intervention_type LIMIT 100"""

OUTPUT_VOLUME_GATE_SQL = SCENARIO_CTES_SQL + """
SELECT DATE '2025-03-31' AS run_date, count(*) AS ranked_rows, count(*) > 1000 AS passed FROM viable"""


def market_investment_summary(ranked: DataFrame, top_n: int = 100) -> DataFrame:
    """Per market: builds within the top_n ROI ranks, their CapEx and annual revenue uplift."""
    top = ranked.where(F.col("roi_rank_in_market") <= top_n)
    return top.groupBy("market_id").agg(
        F.count(F.lit(1)).alias("builds"), F.sum("capex_usd").alias("capex_usd"),
        F.sum("predicted_annual_revenue_uplift_usd").alias("annual_revenue_uplift_usd"),
        F.min("roi_ratio").alias("min_roi_ratio"))


def run_market_investment_summary(spark: SparkSession, root: str, top_n: int = 100,
                                  run_date=DEFAULTS.run_date) -> DataFrame:
    """Budget view of the run's stored ranked list: top builds per market and their totals."""
    return market_investment_summary(stand_in_ranked_list(spark, root, run_date), top_n)


MARKET_INVESTMENT_SUMMARY_SQL = SCENARIO_CTES_SQL + """,
ranked AS (
  SELECT *, rank() OVER (PARTITION BY market_id ORDER BY roi_ratio DESC NULLS LAST) AS roi_rank_in_market FROM viable
)
SELECT market_id, count(*) AS builds, sum(capex_usd) AS capex_usd,
  sum(predicted_annual_revenue_uplift_usd) AS annual_revenue_uplift_usd, min(roi_ratio) AS min_roi_ratio
FROM ranked WHERE roi_rank_in_market <= 100 GROUP BY market_id"""
