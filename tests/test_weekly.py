"""The weekly job's laws on a short run, and a failing gate that stops it."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from cellplan.operators.scenario import INTERVENTIONS
from cellplan.plans import weekly as W


def test_weekly_rows_follow_the_rules(spark, root):
    warehouse = tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))
    out = W.weekly_scoring_job(spark, root, warehouse, n_trials=1, trees=(5, 10), min_ranked_rows=100)
    rows = out.collect()
    assert len(rows) > 100
    by_type = {iv.intervention_type: iv for iv in INTERVENTIONS}
    for r in rows:
        assert 1 <= r["intervention_type"] <= 4 and r["score_uplift"] > 0
        iv = by_type[r["intervention_type"]]
        assert (r["intervention_name"], r["capex_usd"]) == (iv.name, iv.capex_usd)
        assert abs(r["coverage_opportunity_score"] - r["baseline_score"] - r["score_uplift"]) < 1e-9
    recomputed = out.withColumn("m", F.rank().over(Window.partitionBy("market_id").orderBy(
        F.col("roi_ratio").desc_nulls_last()))).withColumn("g", F.rank().over(
        Window.orderBy(F.col("roi_ratio").desc_nulls_last())))
    assert recomputed.where("m != roi_rank_in_market OR g != roi_rank_global").count() == 0
    again = W.weekly_scoring_job(spark, root, warehouse, n_trials=1, trees=(5, 10), min_ranked_rows=100)
    assert again.count() == len(rows)
    assert spark.read.parquet(f"{warehouse}/shap_values").count() % 33 == 0


def test_failed_recall_gate_writes_nothing(spark, small_root):
    warehouse = tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))
    out = W.weekly_scoring_job(spark, small_root, warehouse, n_trials=1, trees=(5, 10), min_recall=1.01)
    assert out.count() == 0
    assert not os.path.exists(f"{warehouse}/ranked_build_list")
    assert not os.path.exists(f"{warehouse}/models/weekly")
