"""Quality gates and monitoring jobs over the snapshot and the ranked lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellplan.functions.numeric import round_half_away
from cellplan.operators import drift as D
from cellplan.operators import quality as Q
from cellplan.operators.lookup import latest_cell_score
from cellplan.operators.roi import stand_in_probability
from cellplan.operators.snapshot import current_rows, snapshot_on
from cellplan.plans.build_list import CURRENT_SNAPSHOT_SQL, viable_builds
from cellplan.plans.config import DEFAULTS, warehouse_for
from cellplan.registry import MONITORED_FEATURES
from cellplan.sources.sinks import replace_value
from cellplan.sources.tables import read_table


def _snapshot(spark, root):
    return read_table(spark, root, "cell_snapshot")


def run_feature_contract_check(spark: SparkSession, root: str) -> DataFrame:
    """Required-column violations of every stored snapshot row."""
    return Q.feature_contract_check(_snapshot(spark, root))


def run_completeness_gate(spark: SparkSession, root: str, feature_date=DEFAULTS.run_date) -> DataFrame:
    """Completeness gate on one feature date of current snapshot rows."""
    rows = snapshot_on(_snapshot(spark, root), feature_date, ("cell_id", "rsrp_median_dbm", "pop_density_per_km2"))
    return Q.completeness_gate(rows, feature_date)


def run_feature_stats(spark: SparkSession, root: str, feature_date=DEFAULTS.run_date) -> DataFrame:
    """Mean and sample stddev of the monitored features on one date."""
    rows = snapshot_on(_snapshot(spark, root), feature_date, ("cell_id", *MONITORED_FEATURES))
    return D.feature_stats(rows)


def run_feature_drift(spark: SparkSession, root: str, run_date=DEFAULTS.run_date,
                      baseline_date=DEFAULTS.baseline_date) -> DataFrame:
    """Drift of the monitored features between the run and baseline dates."""
    snap = _snapshot(spark, root).where(F.col("feature_date").isin(run_date, baseline_date))
    cur = current_rows(snap.select("cell_id", "feature_date", "created_at", *MONITORED_FEATURES))
    return D.feature_drift(cur, run_date, baseline_date)


def run_score_distribution(spark: SparkSession, root: str, run_date=DEFAULTS.run_date) -> DataFrame:
    """Distribution of macro-tower opportunity scores per market in the run's ranked list."""
    return D.score_distribution(viable_builds(spark, root, run_date))


def run_score_drift(spark: SparkSession, root: str, run_date=DEFAULTS.run_date,
                    baseline_date=DEFAULTS.baseline_date) -> DataFrame:
    """Change of each market's mean macro-tower score against the baseline date's list."""
    history = viable_builds(spark, root, run_date).unionByName(viable_builds(spark, root, baseline_date))
    return D.score_drift(history, run_date, baseline_date)


def monitoring_metrics_job(spark: SparkSession, root: str, warehouse: str, run_date=DEFAULTS.run_date,
                           baseline_date=DEFAULTS.baseline_date) -> DataFrame:
    """Compute the metric series and store it under the run date (a rerun replaces it)."""
    current = viable_builds(spark, root, run_date)
    history = current.unionByName(viable_builds(spark, root, baseline_date))
    metrics = D.monitoring_metrics(D.score_distribution(current), D.score_drift(history, run_date, baseline_date),
                                   run_feature_stats(spark, root, run_date), run_date)
    replace_value(metrics, f"{warehouse}/monitoring_metrics", "run_date", run_date)
    return (spark.read.parquet(f"{warehouse}/monitoring_metrics").where(F.col("run_date") == F.lit(run_date))
            .select("metric_type", "label_key", "label_value", "value"))


def run_monitoring_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Monitoring metric series of the default run, appended to the metrics table."""
    return monitoring_metrics_job(spark, root, warehouse_for(spark, root))


def run_latest_cell_score(spark: SparkSession, root: str) -> DataFrame:
    """Newest baseline opportunity score of every candidate cell over all feature dates."""
    snap = _snapshot(spark, root).select(
        "cell_id", "feature_date", "created_at", "market_id", "is_regulatory_constrained",
        "rsrp_median_dbm", "weak_signal_pct", "dist_nearest_tower_km", "dist_nearest_fiber_km")
    # One shuffle by cell serves both the per-date dedup and the per-cell pick.
    cur = current_rows(snap.repartition("cell_id"))
    base = (cur.where(F.col("is_regulatory_constrained") == F.lit(False))
               .select("cell_id", "market_id", F.col("feature_date").alias("scenario_date"),
                       round_half_away(stand_in_probability() * F.lit(100.0), 1).alias("coverage_opportunity_score")))
    return latest_cell_score(base)


# ---- reference SQL (DuckDB dialect) ----------------------------------------------------------

FEATURE_CONTRACT_CHECK_SQL = """
SELECT cell_id, feature_date, errors FROM (
  SELECT cell_id, feature_date, list_filter([
    CASE WHEN cell_id IS NULL OR trim(cell_id) = '' THEN 'cell_id is required but null' END,
    CASE WHEN feature_date IS NULL THEN 'feature_date is required but null' END,
    CASE WHEN market_id IS NULL OR trim(market_id) = '' THEN 'market_id is required but null' END,
    CASE WHEN resolution IS NULL THEN 'resolution is required but null' END,
    CASE WHEN created_at IS NULL THEN 'created_at is required but null' END], lambda x: x IS NOT NULL) AS errors
  FROM cell_snapshot) WHERE len(errors) > 0"""

COMPLETENESS_GATE_SQL = f"""WITH {CURRENT_SNAPSHOT_SQL},
d AS (SELECT * FROM current_snapshot WHERE feature_date = DATE '2025-03-31'),
a AS (SELECT count(*) AS row_count, count(*) FILTER (WHERE cell_id IS NULL) AS null_cell_count,
        count(*) FILTER (WHERE rsrp_median_dbm IS NULL) AS null_rsrp_count,
        count(*) FILTER (WHERE pop_density_per_km2 IS NULL) AS null_pop_count FROM d)
SELECT DATE '2025-03-31' AS feature_date, row_count, null_cell_count, null_rsrp_count, null_pop_count,
  1e0 - null_rsrp_count / nullif(row_count, 0)::DOUBLE AS rsrp_completeness,
  1e0 - null_pop_count / nullif(row_count, 0)::DOUBLE AS pop_completeness,
  row_count > 0 AND coalesce(1e0 - null_rsrp_count / nullif(row_count, 0)::DOUBLE >= 0.95e0, false)
    AND coalesce(1e0 - null_pop_count / nullif(row_count, 0)::DOUBLE >= 0.95e0, false) AS passed
FROM a"""


def _stats_sql() -> str:
    parts = [f"SELECT '{f}' AS feature, count({f}) AS n, avg({f}) AS mean, stddev_samp({f}) AS stddev FROM d"
             for f in MONITORED_FEATURES]
    return (f"WITH {CURRENT_SNAPSHOT_SQL},\nd AS (SELECT * FROM current_snapshot WHERE feature_date = DATE '2025-03-31')\n"
            + "\nUNION ALL ".join(parts))


FEATURE_STATS_SQL = _stats_sql()


def _drift_sql() -> str:
    parts = []
    for f in MONITORED_FEATURES:
        parts.append(f"""SELECT '{f}' AS feature, r.m AS mean_run, b.m AS mean_base, b.s AS std_base,
  (r.m - b.m) / nullif(b.s, 0e0) AS mean_shift_sd, r.nr AS null_rate_run, b.nr AS null_rate_base, r.nr - b.nr AS null_rate_change
FROM (SELECT avg({f}) AS m, count(*) FILTER (WHERE {f} IS NULL) / nullif(count(*), 0)::DOUBLE AS nr FROM cur WHERE feature_date = DATE '2025-03-31') r,
     (SELECT avg({f}) AS m, stddev_samp({f}) AS s, count(*) FILTER (WHERE {f} IS NULL) / nullif(count(*), 0)::DOUBLE AS nr
      FROM cur WHERE feature_date = DATE '2025-03-03') b""")
    return f"WITH {CURRENT_SNAPSHOT_SQL},\ncur AS (SELECT * FROM current_snapshot)\n" + "\nUNION ALL\n".join(parts)


FEATURE_DRIFT_SQL = _drift_sql()
