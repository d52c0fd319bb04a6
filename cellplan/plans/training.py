"""Training-set preparation, spatial folds and model-quality metrics.

The labelled set is the current snapshot of one feature date with a known
gap label, joined to the grid for its spatial block. Metrics here score the
deterministic stand-in gap score s = 1 - p so they can be checked exactly;
the model jobs in :mod:`cellplan.plans.model` reuse the same operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellplan.functions.numeric import with_one_row
from cellplan.operators import folds as FO
from cellplan.operators import metrics as ME
from cellplan.operators.roi import stand_in_probability
from cellplan.operators.snapshot import snapshot_on
from cellplan.plans.build_list import CURRENT_SNAPSHOT_SQL, STAND_IN_P_SQL, _FEATURES_SQL
from cellplan.plans.config import DEFAULTS, warehouse_for
from cellplan.registry import FEATURE_NAMES, SNAPSHOT_COLUMNS
from cellplan.sources.sinks import replace_value
from cellplan.sources.tables import read_table

LABELED_COLUMNS = ("cell_id", "market_id", "block_id", *FEATURE_NAMES, "coverage_gap_label")


def labeled_training_set(snapshot: DataFrame, grid: DataFrame, feature_date,
                         market_id: str | None = None) -> DataFrame:
    """Current labelled rows of one date with the block of their cell (NULL if the cell is unknown)."""
    rows = snapshot_on(snapshot, feature_date, SNAPSHOT_COLUMNS).where(F.col("coverage_gap_label").isNotNull())
    if market_id is not None:
        rows = rows.where(F.col("market_id") == market_id)
    return rows.join(grid.select("cell_id", "block_id"), "cell_id", "left").select(*LABELED_COLUMNS)


def feature_matrix(labeled: DataFrame) -> DataFrame:
    """Ordered numeric features (booleans as 1.0/0.0, NULL as NaN) and the label."""
    feats = F.array(*[F.coalesce(F.col(f).cast("double"), F.lit(float("nan"))) for f in FEATURE_NAMES])
    return labeled.select("cell_id", "block_id", feats.alias("features"), F.col("coverage_gap_label").alias("label"))


def stand_in_gap_scores(labeled: DataFrame) -> DataFrame:
    """label and gap score s = 1 - stand-in p (rows with NULL s dropped)."""
    return (labeled.withColumn("score", F.lit(1.0) - stand_in_probability())
                   .withColumn("label", F.col("coverage_gap_label")).where(F.col("score").isNotNull()))


def labeled(spark: SparkSession, root: str, feature_date=DEFAULTS.training_date,
            market_id: str | None = None) -> DataFrame:
    return labeled_training_set(read_table(spark, root, "cell_snapshot"), read_table(spark, root, "grid_cells"),
                                feature_date, market_id)


def run_labeled_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Labelled rows of the training date with their spatial block."""
    return labeled(spark, root)


def training_set_export_job(rows: DataFrame, warehouse: str, feature_date) -> DataFrame:
    """Write one date's labelled rows (replacing that date) and return what was written."""
    out = rows.withColumn("feature_date", F.lit(feature_date))
    cols = ["cell_id", "market_id", "block_id", "feature_date", *FEATURE_NAMES, "coverage_gap_label"]
    replace_value(out.select(*cols), f"{warehouse}/training_set", "feature_date", feature_date, sort_within=("block_id",))
    return (rows.sparkSession.read.parquet(f"{warehouse}/training_set")
            .where(F.col("feature_date") == F.lit(feature_date)).select(*cols))


def run_training_set_export(spark: SparkSession, root: str, feature_date=DEFAULTS.training_date) -> DataFrame:
    """Parquet training extract of the training date."""
    return training_set_export_job(labeled(spark, root, feature_date), warehouse_for(spark, root), feature_date)


def run_feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Feature vectors and labels of the labelled set."""
    return feature_matrix(labeled(spark, root))


def run_spatial_block_folds(spark: SparkSession, root: str, k: int = DEFAULTS.n_folds) -> DataFrame:
    """Fold of each spatial block."""
    folds = FO.block_folds(labeled(spark, root), k)
    FO.assert_enough_blocks(folds)
    return folds.select("block_id", "block_index", "fold")


def _rows_and_folds(spark, root, k):
    rows = labeled(spark, root)
    folds = FO.block_folds(rows, k)
    return FO.rows_with_fold(rows, folds), folds


def run_fold_split(spark: SparkSession, root: str, k: int = DEFAULTS.n_folds) -> DataFrame:
    """Train/test role of every labelled cell in every kept fold."""
    rows, folds = _rows_and_folds(spark, root, k)
    return FO.fold_split(rows, FO.fold_ids(folds))


def run_fold_report(spark: SparkSession, root: str, k: int = DEFAULTS.n_folds) -> DataFrame:
    """Summary of the spatial folds."""
    rows, folds = _rows_and_folds(spark, root, k)
    return FO.fold_report(rows, folds)


def run_training_profile(spark: SparkSession, root: str, k: int = DEFAULTS.n_folds) -> DataFrame:
    """Sample, feature and fold counts and positive-label rate of the training set."""
    rows, folds = _rows_and_folds(spark, root, k)
    n_folds = folds.where(F.col("fold").isNotNull()).agg(F.countDistinct("fold").alias("n_folds"))
    prof = rows.agg(F.count(F.lit(1)).alias("n_samples"), F.avg("coverage_gap_label").alias("positive_rate"))
    return with_one_row(prof, n_folds).select(
        F.col("n_samples").cast("long"), F.lit(len(FEATURE_NAMES)).cast("long").alias("n_features"),
        F.col("n_folds").cast("long"), "positive_rate")


def run_threshold_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts, precision, recall and F1 of the stand-in gap score at 0.40."""
    return ME.threshold_metrics(stand_in_gap_scores(labeled(spark, root)), threshold=DEFAULTS.threshold)


def run_ranking_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC and average precision of the stand-in gap score."""
    return ME.ranking_metrics(stand_in_gap_scores(labeled(spark, root)))


def per_fold_metrics(scored_rows: DataFrame, folds: list[int], threshold: float) -> DataFrame:
    """Threshold and ranking metrics on each fold's test rows (rows carry fold, score, label)."""
    test = scored_rows.where(F.col("fold").isin(folds)) if folds else scored_rows.where(F.lit(False))
    thr = ME.threshold_metrics(test, ["fold"], threshold=threshold)
    rank = ME.ranking_metrics(test, ["fold"])
    kept = scored_rows.sparkSession.createDataFrame([(f,) for f in folds], "fold long")
    # A fold without scored rows stays, with no metrics, so that a gate counts it.
    return kept.join(thr.withColumn("fold", F.col("fold").cast("long")), "fold", "left").join(
        rank.select(F.col("fold").cast("long"), "auc", "average_precision"), "fold", "left")


def run_recall_gate(spark: SparkSession, root: str, k: int = DEFAULTS.n_folds) -> DataFrame:
    """Recall gate over spatial folds, scoring with the stand-in gap score."""
    rows, folds = _rows_and_folds(spark, root, k)
    kept = FO.fold_split(rows, FO.fold_ids(folds)).select("fold").distinct()
    kept_ids = sorted(r[0] for r in kept.collect())
    per_fold = per_fold_metrics(stand_in_gap_scores(rows), kept_ids, DEFAULTS.threshold)
    return ME.recall_gate(per_fold, DEFAULTS.min_recall)


def run_metrics_by_tier(spark: SparkSession, root: str) -> DataFrame:
    """Threshold and ranking metrics of the stand-in gap score per market density tier."""
    markets = read_table(spark, root, "markets").select("market_id", "density_tier")
    rows = stand_in_gap_scores(labeled(spark, root)).join(markets, "market_id")
    thr = ME.threshold_metrics(rows, ["density_tier"], threshold=DEFAULTS.threshold)
    rank = ME.ranking_metrics(rows, ["density_tier"])
    return (thr.join(rank, "density_tier")
               .select("density_tier", "n", "recall", "precision", "f1", "auc", "average_precision"))


# ---- reference SQL (DuckDB dialect) ----------------------------------------------------------

LABELED_CTES_SQL = f"""WITH {CURRENT_SNAPSHOT_SQL},
labeled AS (
  SELECT c.cell_id, c.market_id, g.block_id, {_FEATURES_SQL.replace(chr(10), ' ')}, c.coverage_gap_label
  FROM current_snapshot c LEFT JOIN (SELECT cell_id, block_id FROM grid_cells) g USING (cell_id)
  WHERE c.feature_date = DATE '2025-03-24' AND c.coverage_gap_label IS NOT NULL
),
blocks AS (
  SELECT block_id, i AS block_index, n, greatest(1, n // 5) AS size,
    CASE WHEN i < 5 * greatest(1, n // 5) THEN i // greatest(1, n // 5) END AS fold
  FROM (SELECT block_id, row_number() OVER (ORDER BY block_id) - 1 AS i, count(*) OVER () AS n
        FROM (SELECT DISTINCT block_id FROM labeled WHERE block_id IS NOT NULL))
),
rows_folded AS (SELECT l.*, b.fold FROM labeled l LEFT JOIN blocks b USING (block_id)),
scored AS (SELECT *, 1e0 - {STAND_IN_P_SQL} AS score, coverage_gap_label AS label FROM rows_folded
           WHERE {STAND_IN_P_SQL} IS NOT NULL)"""

LABELED_TRAINING_SET_SQL = LABELED_CTES_SQL + "\nSELECT * FROM labeled"

FEATURE_MATRIX_SQL = LABELED_CTES_SQL + "\nSELECT cell_id, block_id, [" + ", ".join(
    f"coalesce(CAST({f} AS DOUBLE), 'NaN'::DOUBLE)" for f in FEATURE_NAMES) + "] AS features, coverage_gap_label AS label FROM labeled"

SPATIAL_BLOCK_FOLDS_SQL = LABELED_CTES_SQL + "\nSELECT block_id, CAST(block_index AS BIGINT) AS block_index, CAST(fold AS BIGINT) AS fold FROM blocks"

FOLD_SPLIT_SQL = LABELED_CTES_SQL + """,
member AS (
  SELECT f.fold, r.cell_id, CASE WHEN r.fold = f.fold THEN 'test' ELSE 'train' END AS role
  FROM rows_folded r CROSS JOIN (SELECT DISTINCT fold FROM blocks WHERE fold IS NOT NULL) f
),
kept AS (SELECT fold FROM member GROUP BY fold
         HAVING count(*) FILTER (WHERE role = 'test') > 0 AND count(*) FILTER (WHERE role = 'train') > 0)
SELECT CAST(fold AS BIGINT) AS fold, cell_id, role FROM member WHERE fold IN (SELECT fold FROM kept)"""

FOLD_REPORT_SQL = LABELED_CTES_SQL + """,
br AS (SELECT b.block_id, b.fold, b.size, (SELECT count(*) FROM labeled l WHERE l.block_id = b.block_id) AS r FROM blocks b),
fr AS (SELECT fold, sum(r) AS r FROM br WHERE fold IS NOT NULL GROUP BY fold)
SELECT count(*)::BIGINT AS n_blocks, count(DISTINCT fold)::BIGINT AS n_folds, max(size)::BIGINT AS blocks_per_fold,
  (count(*) FILTER (WHERE fold IS NULL))::BIGINT AS leftover_blocks, min(r)::BIGINT AS min_block_rows,
  (SELECT min(r) FROM fr)::BIGINT AS min_fold_rows, (SELECT max(r) FROM fr)::BIGINT AS max_fold_rows
FROM br"""

TRAINING_PROFILE_SQL = LABELED_CTES_SQL + """
SELECT count(*)::BIGINT AS n_samples, 33::BIGINT AS n_features,
  (SELECT count(DISTINCT fold) FROM blocks WHERE fold IS NOT NULL)::BIGINT AS n_folds,
  avg(coverage_gap_label) AS positive_rate FROM labeled"""

_THRESH_SQL = """count(*) FILTER (WHERE score >= 0.4e0 AND label = 1) AS tp, count(*) FILTER (WHERE score >= 0.4e0 AND label <> 1) AS fp,
  count(*) FILTER (WHERE score < 0.4e0 AND label = 1) AS fn, count(*) FILTER (WHERE score < 0.4e0 AND label <> 1) AS tn"""


def _ratio(a: str, b: str) -> str:
    return f"coalesce(({a}) / nullif(({b}), 0)::DOUBLE, 0e0)"


THRESHOLD_METRICS_SQL = LABELED_CTES_SQL + f""",
c AS (SELECT {_THRESH_SQL} FROM scored)
SELECT tp, fp, fn, tn, {_ratio('tp', 'tp + fp')} AS precision, {_ratio('tp', 'tp + fn')} AS recall,
  {_ratio('2 * tp', '2 * tp + fp + fn')} AS f1 FROM c"""


def _ranking_sql(keys: str) -> str:
    k = f"{keys}, " if keys else ""
    part = f"PARTITION BY {keys} " if keys else ""
    join = f"USING ({keys})" if keys else "ON true"
    return f""",
g AS (SELECT {k}score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM scored GROUP BY {k}score),
c AS (SELECT *, coalesce(sum(pos) OVER ({part}ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pa,
        coalesce(sum(neg) OVER ({part}ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS na FROM g),
t AS (SELECT {k}sum(pos) AS p_tot, sum(neg) AS n_tot FROM g {"GROUP BY " + keys if keys else ""}),
rk AS (
  SELECT {k}(p_tot + n_tot)::BIGINT AS n, p_tot::BIGINT AS positives,
    CASE WHEN p_tot > 0 AND n_tot > 0 THEN sum(pos * (n_tot - na - neg + 0.5e0 * neg)) / (p_tot * n_tot) END AS auc,
    CASE WHEN p_tot > 0 THEN sum(pos / p_tot * (pa + pos) / (pa + pos + na + neg)) END AS average_precision
  FROM c JOIN t {join} GROUP BY {k}p_tot, n_tot
)"""


RANKING_METRICS_SQL = LABELED_CTES_SQL + _ranking_sql("") + "\nSELECT n, positives, auc, average_precision FROM rk"

METRICS_BY_TIER_SQL = (LABELED_CTES_SQL.replace("scored AS (SELECT *,", "scored0 AS (SELECT *,")
                       + """,
scored AS (SELECT s.*, m.density_tier FROM scored0 s JOIN markets m USING (market_id))""" + _ranking_sql("density_tier") + f""",
th AS (SELECT density_tier, {_THRESH_SQL} FROM scored GROUP BY density_tier)
SELECT density_tier, n, {_ratio('tp', 'tp + fn')} AS recall, {_ratio('tp', 'tp + fp')} AS precision,
  {_ratio('2 * tp', '2 * tp + fp + fn')} AS f1, auc, average_precision
FROM th JOIN rk USING (density_tier)""")

RECALL_GATE_SQL = (LABELED_CTES_SQL.replace("scored AS (SELECT *,", "scored0 AS (SELECT *,")
                   + """,
kept AS (SELECT fold FROM (SELECT DISTINCT fold FROM blocks WHERE fold IS NOT NULL) f
         WHERE EXISTS (SELECT 1 FROM rows_folded r WHERE r.fold = f.fold)
           AND EXISTS (SELECT 1 FROM rows_folded r WHERE r.fold IS DISTINCT FROM f.fold)),
scored AS (SELECT * FROM scored0 WHERE fold IN (SELECT fold FROM kept))""" + _ranking_sql("fold") + f""",
th AS (SELECT fold, {_THRESH_SQL} FROM scored GROUP BY fold),
pf AS (SELECT fold, {_ratio('tp', 'tp + fn')} AS recall, {_ratio('2 * tp', '2 * tp + fp + fn')} AS f1, auc
       FROM th LEFT JOIN rk USING (fold))
SELECT count(*)::BIGINT AS n_folds, avg(coalesce(recall, 0e0)) AS mean_recall, avg(auc) AS mean_auc,
  avg(coalesce(f1, 0e0)) AS mean_f1, coalesce(avg(coalesce(recall, 0e0)) >= 0.7e0, false) AS passed FROM pf""")
