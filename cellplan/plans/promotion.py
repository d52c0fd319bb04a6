"""Champion and challenger: which gap classifier is in service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellplan.operators import folds as FO
from cellplan.operators import metrics as ME
from cellplan.operators import model as MD
from cellplan.operators.model_store import put_in_use
from cellplan.plans.config import DEFAULTS, warehouse_for
from cellplan.plans.model import store_of, training_rows

COLUMNS = ("model string, trained_on date, n_train long, n_test long, recall double, auc double, average_precision double, "
           "promoted boolean")


def promote(spark: SparkSession, champion: DataFrame, challenger: DataFrame, dates: tuple, store: str, k: int = DEFAULTS.n_folds,
            min_recall: float = DEFAULTS.min_recall, threshold: float = DEFAULTS.threshold) -> DataFrame:
    """Fit both models without the blocks of the challenger's first fold, score those, and put the better model in service.

    The challenger is promoted if it finds at least ``min_recall`` of the gaps and ranks cells better than the champion. One
    row per model; none, and no change of service, if that fold has no rows to train or test on, or a model has no rows.
    """
    folds = FO.block_folds(challenger, k)
    placed = FO.rows_with_fold(challenger, folds)
    held = placed.where("fold = 0").drop("fold").checkpoint()
    blocks = folds.where("fold = 0").select("block_id")
    rows = {name: r.join(blocks, "block_id", "left_anti").checkpoint() for name, r in (("champion", champion), ("challenger", challenger))}
    sizes, n_test = {name: r.count() for name, r in rows.items()}, held.count()
    if not n_test or not all(sizes.values()):
        return spark.createDataFrame([], COLUMNS)
    models = {name: MD.fit(r) for name, r in rows.items()}
    scored = None
    for name, model in models.items():
        part = MD.gap_probability(model, held).select(F.lit(name).alias("model"), F.col("gap_probability").alias("score"), F.col("coverage_gap_label").alias("label"))
        scored = part if scored is None else scored.unionByName(part)
    found = ME.threshold_metrics(scored, ["model"], threshold=threshold).join(ME.ranking_metrics(scored, ["model"]), "model")
    metrics = {r["model"]: r for r in found.select("model", "recall", "auc", "average_precision").collect()}
    old, new = metrics["champion"], metrics["challenger"]
    better = None not in (old["auc"], new["auc"], new["recall"]) and new["recall"] >= min_recall and new["auc"] > old["auc"]
    chosen = "challenger" if better else "champion"
    trained_on = dict(zip(("champion", "challenger"), dates))
    put_in_use(spark, models[chosen], store, trained_on[chosen])
    return spark.createDataFrame([(name, trained_on[name], sizes[name], n_test, *metrics[name][1:], name == chosen) for name in models], COLUMNS)


def run_model_promotion(spark: SparkSession, root: str) -> DataFrame:
    """Retrain on the newest labelled date, compare with the older model on held-out blocks, and put the better one in service."""
    dates = DEFAULTS.baseline_date, DEFAULTS.training_date
    champion, challenger = (training_rows(spark, root, date) for date in dates)
    return promote(spark, champion, challenger, dates, store_of(warehouse_for(spark, root), "in_service"))
