"""The weekly job and the site what-if, composed from the other jobs in one Spark session.

Order: freshness and completeness gates, spatial folds, seeded search,
cross-validation and the recall gate, final training, scenario scoring and
ranking, the output volume gate; then the model, TreeSHAP, scores, lists, drift
and monitoring metrics are written. A failed gate returns an empty result and
writes nothing.
"""

from __future__ import annotations

import datetime as dt
import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellplan.operators import drift as D
from cellplan.operators import metrics as ME
from cellplan.operators import model as MD
from cellplan.operators import spatial as SP
from cellplan.operators.model_store import put_in_use
from cellplan.operators.roi import GAP_REDUCTION, roi_metrics, opportunity_score, stand_in_probability
from cellplan.operators.scenario import scenario_features
from cellplan.operators.snapshot import scenario_candidates
from cellplan.plans import build_list as B
from cellplan.plans import ingest as G
from cellplan.plans import model as M
from cellplan.plans.config import DEFAULTS, warehouse_for
from cellplan.plans.monitoring import run_completeness_gate, run_feature_stats
from cellplan.sources.sinks import read_partition, replace_value
from cellplan.sources.tables import read_table


log = logging.getLogger(__name__)

#: Ranked lists scored by the trained model, apart from those of the stand-in scorer.
MODEL_LISTS = "model_ranked_build_list"


def _d(v):
    return dt.date.fromisoformat(v) if isinstance(v, str) else v


def _empty_ranked(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "cell_id string, market_id string, scenario_date date, intervention_type long, "
                                     "intervention_name string, capex_usd double, baseline_score double, "
                                     "coverage_opportunity_score double, score_uplift double, "
                                     "predicted_annual_revenue_uplift_usd double, roi_ratio double, "
                                     "roi_rank_in_market long, roi_rank_global long, scored_at timestamp")


def weekly_scoring_job(spark: SparkSession, root: str, warehouse: str, training_date=DEFAULTS.training_date,
                       run_date=DEFAULTS.run_date, baseline_date=DEFAULTS.baseline_date, k: int = DEFAULTS.n_folds,
                       n_trials: int = 50, trees: tuple[int, int] = (20, 60), min_recall: float = DEFAULTS.min_recall,
                       min_ranked_rows: int = 1000) -> DataFrame:
    run_date, training_date = _d(run_date), _d(training_date)
    gates = G.run_freshness_gate(spark, root, run_date).collect()
    if not all(r["passed"] for r in gates):
        log.warning("weekly run stopped by the freshness gate: %s", gates)
        return _empty_ranked(spark)
    completeness = run_completeness_gate(spark, root, run_date).first()
    if not completeness["passed"]:
        log.warning("weekly run stopped by the completeness gate: %s", completeness)
        return _empty_ranked(spark)

    rows = M.training_rows(spark, root, training_date)
    best = M.hyperparameter_search(rows, n_trials, k, DEFAULTS.seed, trees).where("best").first()
    settings = MD.GbtSettings(**json.loads(best["settings"])) if best else MD.GbtSettings()
    per_fold = M.cross_validate(rows, k, settings, DEFAULTS.seed)
    gate = ME.recall_gate(per_fold, min_recall).first()
    if not gate["passed"]:
        log.warning("weekly run stopped by the recall gate: %s", gate)
        return _empty_ranked(spark)

    # Nothing is written until the last gate has passed. Scenarios are scored once; ranking reads the stored scores.
    model = MD.fit(rows, settings, DEFAULTS.seed)
    snapshot = read_table(spark, root, "cell_snapshot")
    scored = _model_scores(model, snapshot, run_date)
    ranked = _model_ranked(scored)
    n_ranked = ranked.count()
    if n_ranked <= min_ranked_rows:
        log.warning("weekly run stopped by the output volume gate: %d ranked rows", n_ranked)
        return _empty_ranked(spark)

    path = put_in_use(spark, model, M.store_of(warehouse, "weekly"), training_date)
    M.shap_job(spark, root, warehouse, run_date, path, "weekly")
    replace_value(scored.select(*B.SCORE_COLUMNS), f"{warehouse}/scenario_predictions", "scenario_date", run_date)
    lists = f"{warehouse}/{MODEL_LISTS}"
    replace_value(ranked, lists, "scenario_date", run_date, sort_within=("market_id", "roi_rank_in_market"))
    baseline_date = _d(baseline_date)
    history = spark.read.parquet(lists)
    if history.where(F.col("scenario_date") == F.lit(baseline_date)).isEmpty():
        # The first run has no earlier list: rank the baseline date with the same model.
        replace_value(_model_ranked(_model_scores(model, snapshot, baseline_date)), lists, "scenario_date", baseline_date,
                      sort_within=("market_id", "roi_rank_in_market"))
        history = spark.read.parquet(lists)

    distribution = D.score_distribution(history.where(F.col("scenario_date") == F.lit(run_date)))
    drift = D.score_drift(history, run_date, baseline_date)
    replace_value(drift, f"{warehouse}/score_drift", "run_date", run_date)
    metrics = D.monitoring_metrics(distribution, drift, run_feature_stats(spark, root, run_date), run_date)
    replace_value(metrics, f"{warehouse}/model_monitoring_metrics", "run_date", run_date)
    return read_partition(spark, lists, "scenario_date", run_date).select(*B.RANKED_COLUMNS)


def _model_scores(model, snapshot: DataFrame, date) -> DataFrame:
    return M.score_scenarios(model, scenario_features(scenario_candidates(snapshot, date))).checkpoint(eager=True)


def _model_ranked(scored: DataFrame) -> DataFrame:
    return B.build_ranked_list(scored, score_transform=lambda g: F.lit(1.0) - g).checkpoint(eager=True)


def run_weekly_scoring(spark: SparkSession, root: str) -> DataFrame:
    """The weekly job for the default dates. Its search tries 50 settings of up to 60 trees; more trees are a parameter."""
    return weekly_scoring_job(spark, root, warehouse_for(spark, root))


WHAT_IF_COLUMNS = ("tower_id", "cell_id", "market_id", "intervention_type", "capex_usd", "baseline_score",
                   "coverage_opportunity_score", "score_uplift", "predicted_annual_revenue_uplift_usd", "roi_ratio")


def site_what_if(sites: DataFrame, grid: DataFrame, markets: DataFrame, snapshot: DataFrame, run_date,
                 types: tuple[int, ...] = (1, 2, 3, 4)) -> DataFrame:
    """Uplift and ROI of chosen interventions at proposed sites (tower_id, latitude, longitude).

    Each site maps to the nearest grid cell of its box market; sites whose cell is
    constrained or absent on the run date give no rows. Scores use the gap
    probability g = 1 - p of the stand-in scorer, with uplift = baseline - score.
    """
    assigned = SP.assign_cells(sites, grid, markets, key="tower_id").select("tower_id", "cell_id")
    cand = scenario_candidates(snapshot, run_date)
    fanned = scenario_features(assigned.join(cand, "cell_id"), types=types)
    scored = fanned.withColumn("predicted_gap_score", F.lit(1.0) - stand_in_probability())
    roi = roi_metrics(opportunity_score(scored), GAP_REDUCTION)
    return roi.where(F.col("intervention_type") > 0).select(*WHAT_IF_COLUMNS)


def run_site_what_if(spark: SparkSession, root: str, run_date=DEFAULTS.run_date) -> DataFrame:
    """What-if of the four build types at every planned tower site."""
    inv = G.inventory_current(spark, root)
    planned = (inv.where(F.lower(F.trim(F.col("status"))) == "planned")
               .select("tower_id", "latitude", "longitude").distinct())
    return site_what_if(planned, read_table(spark, root, "grid_cells"), read_table(spark, root, "markets"),
                        read_table(spark, root, "cell_snapshot"), run_date)


# ---- reference SQL (DuckDB dialect) ----------------------------------------------------------

def _site_what_if_sql() -> str:
    from cellplan.plans.build_list import SCENARIO_CTES_SQL, STAND_IN_P_SQL, _round_sql
    from cellplan.plans.features import great_circle_sql
    from cellplan.plans.ingest import INVENTORY_VALIDATED_SQL
    scenario_ctes = SCENARIO_CTES_SQL[len("WITH "):]
    hav = great_circle_sql("p.latitude", "p.longitude", "g.center_lat", "g.center_lon")
    g = f"(1e0 - {STAND_IN_P_SQL})"
    return INVENTORY_VALIDATED_SQL + f""",
inv_current AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sector_id ORDER BY export_date DESC, line_no DESC) AS rn
                 FROM inventory_curated) WHERE rn = 1
),
planned AS (
  SELECT DISTINCT tower_id, latitude, longitude FROM inv_current WHERE lower(trim(status)) = 'planned'
),
planned_market AS (
  SELECT p.*, (SELECT min(m.market_id) FROM markets m WHERE p.latitude BETWEEN m.min_lat AND m.max_lat
               AND p.longitude BETWEEN m.min_lon AND m.max_lon) AS box_market
  FROM planned p
),
site_cell AS (
  SELECT tower_id, cell_id FROM (
    SELECT p.tower_id, g.cell_id, row_number() OVER (PARTITION BY p.tower_id ORDER BY {hav}, g.cell_id) AS rn
    FROM planned_market p JOIN grid_cells g ON g.market_id = p.box_market) WHERE rn = 1
),
{scenario_ctes},
wi AS (
  SELECT sc.tower_id, s.cell_id, s.market_id, s.intervention_type, s.capex_usd, s.revenue_per_km2,
    {_round_sql(g + ' * 100e0', 1)} AS cos
  FROM site_cell sc JOIN scenarios s USING (cell_id)
),
wr AS (
  SELECT w.*, b.cos AS baseline_score, (b.cos - w.cos) / 100e0 * w.revenue_per_km2 * 12e0 AS annual
  FROM wi w JOIN wi b ON b.tower_id = w.tower_id AND b.intervention_type = 0
)
SELECT tower_id, cell_id, market_id, intervention_type, capex_usd, baseline_score, cos AS coverage_opportunity_score,
  baseline_score - cos AS score_uplift, {_round_sql('annual', 2)} AS predicted_annual_revenue_uplift_usd,
  annual / nullif(capex_usd, 0e0) AS roi_ratio
FROM wr WHERE intervention_type > 0"""


SITE_WHAT_IF_SQL = _site_what_if_sql()
