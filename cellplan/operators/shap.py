"""Exact path-dependent TreeSHAP for MLlib boosted trees, in log-odds.

The ensemble (a few hundred nodes) is read from the saved model and
broadcast. Attributions are computed per Arrow batch with NumPy: the
TreeSHAP recursion visits the same nodes for every row, only the fractions
differ, so each step is one vector operation over the whole batch.
Spark's probability is 1 / (1 + exp(-2 F)) with F = sum(weight_t * tree_t(x)),
so the log-odds of a row is 2 F and each tree's values are scaled by 2 * weight_t.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellplan.operators.model import MISSING
from cellplan.registry import FEATURE_NAMES


def read_ensemble(spark: SparkSession, model_path: str) -> list[dict]:
    """Trees of a saved GBT model as dicts of arrays indexed by node id (the model is small).

    Keys: left, right, feature, threshold, value, cover (weighted training count) and
    scale (2 * tree weight, turning tree outputs into log-odds).
    """
    weights = {r["treeID"]: r["weights"] for r in spark.read.parquet(f"{model_path}/treesMetadata")
               .select(F.col("_1").alias("treeID"), F.col("_3").alias("weights")).collect()}
    rows = (spark.read.parquet(f"{model_path}/data")
            .select("treeID", "nodeData.id", "nodeData.prediction", "nodeData.impurityStats", "nodeData.leftChild",
                    "nodeData.rightChild", "nodeData.split.featureIndex", "nodeData.split.leftCategoriesOrThreshold")
            .collect())
    by_tree: dict[int, list] = {}
    for r in rows:
        by_tree.setdefault(r["treeID"], []).append(r)
    trees = []
    for tid in sorted(by_tree):
        nodes = by_tree[tid]
        n = max(r["id"] for r in nodes) + 1
        t = {"left": np.full(n, -1), "right": np.full(n, -1), "feature": np.full(n, -1),
             "threshold": np.zeros(n), "value": np.zeros(n), "cover": np.zeros(n), "scale": 2.0 * float(weights[tid])}
        for r in nodes:
            i = r["id"]
            t["left"][i], t["right"][i] = r["leftChild"], r["rightChild"]
            t["value"][i] = r["prediction"]
            t["cover"][i] = r["impurityStats"][0]
            if r["leftChild"] >= 0:
                t["feature"][i] = r["featureIndex"]
                t["threshold"][i] = r["leftCategoriesOrThreshold"][0]
        trees.append(t)
    return trees


def expected_value(trees: list[dict]) -> float:
    """Cover-weighted mean output in log-odds: the attribution base value."""
    total = 0.0
    for t in trees:
        leaves = t["left"] < 0
        total += t["scale"] * float(np.sum(t["value"][leaves] * t["cover"][leaves]) / t["cover"][0])
    return total


def _extend(path, zero, one, feat):
    depth = len(path)
    path = [list(e) for e in path]
    n = one.shape[0]
    path.append([feat, zero, one, np.ones(n) if depth == 0 else np.zeros(n)])
    for i in range(depth - 1, -1, -1):
        path[i + 1][3] = path[i + 1][3] + one * path[i][3] * (i + 1) / (depth + 1)
        path[i][3] = zero * path[i][3] * (depth - i) / (depth + 1)
    return path


def _unwind(path, idx):
    depth = len(path) - 1
    one, zero = path[idx][2], path[idx][1]
    path = [list(e) for e in path]
    nxt = path[depth][3]
    has_one = one != 0
    safe_one = np.where(has_one, one, 1.0)
    for i in range(depth - 1, -1, -1):
        tmp = path[i][3]
        w_one = nxt * (depth + 1) / ((i + 1) * safe_one)
        w_zero = (tmp * (depth + 1)) / (zero * (depth - i)) if zero != 0 else np.zeros_like(tmp)
        path[i][3] = np.where(has_one, w_one, w_zero)
        nxt = np.where(has_one, tmp - path[i][3] * zero * (depth - i) / (depth + 1), nxt)
    for i in range(idx, depth):
        path[i][0], path[i][1], path[i][2] = path[i + 1][0], path[i + 1][1], path[i + 1][2]
    return path[:depth]


def _unwound_sum(path, idx):
    depth = len(path) - 1
    one, zero = path[idx][2], path[idx][1]
    nxt = path[depth][3]
    total = np.zeros_like(nxt)
    has_one = one != 0
    safe_one = np.where(has_one, one, 1.0)
    for i in range(depth - 1, -1, -1):
        tmp = nxt * (depth + 1) / ((i + 1) * safe_one)
        zero_part = (path[i][3] / zero) / ((depth - i) / (depth + 1)) if zero != 0 else np.zeros_like(tmp)
        total = total + np.where(has_one, tmp, zero_part)
        nxt = np.where(has_one, path[i][3] - tmp * zero * ((depth - i) / (depth + 1)), nxt)
    return total


def tree_shap_values(trees: list[dict], x: np.ndarray) -> np.ndarray:
    """Attributions (rows x features) in log-odds for a matrix of feature rows."""
    n, m = x.shape
    phi = np.zeros((n, m))

    def recurse(t: dict, node: int, path, zero, one, feat):
        path = _extend(path, zero, one, feat)
        left, right = int(t["left"][node]), int(t["right"][node])
        if left < 0:
            for i in range(1, len(path)):
                w = _unwound_sum(path, i)
                f = path[i][0]
                phi[:, f] += w * (path[i][2] - path[i][1]) * t["value"][node] * t["scale"]
            return
        f = int(t["feature"][node])
        goes_left = (x[:, f] <= t["threshold"][node]).astype(float)
        inc_zero, inc_one = 1.0, np.ones(n)
        for k in range(len(path)):
            if path[k][0] == f:
                inc_zero, inc_one = path[k][1], path[k][2]
                path = _unwind(path, k)
                break
        cover = t["cover"][node]
        recurse(t, left, path, t["cover"][left] / cover * inc_zero, inc_one * goes_left, f)
        recurse(t, right, path, t["cover"][right] / cover * inc_zero, inc_one * (1.0 - goes_left), f)

    for t in trees:
        recurse(t, 0, [], 1.0, np.ones(n), -1)
    return phi


def predict_log_odds(trees: list[dict], x: np.ndarray) -> np.ndarray:
    out = np.zeros(x.shape[0])
    for t in trees:
        node = np.zeros(x.shape[0], dtype=int)
        for _ in range(64):
            internal = t["left"][node] >= 0
            if not internal.any():
                break
            f = np.where(internal, t["feature"][node], 0)
            go_left = x[np.arange(x.shape[0]), f] <= t["threshold"][node]
            node = np.where(internal, np.where(go_left, t["left"][node], t["right"][node]), node)
        out += t["scale"] * t["value"][node]
    return out


SHAP_SCHEMA = T.StructType([
    T.StructField("cell_id", T.StringType()), T.StructField("run_date", T.DateType()),
    T.StructField("feature_name", T.StringType()), T.StructField("shap_value", T.DoubleType()),
    T.StructField("base_value", T.DoubleType())])


def tree_shap(rows: DataFrame, trees: list[dict], run_date, features=FEATURE_NAMES) -> DataFrame:
    """One row per (cell, feature) with its attribution and the shared base value.

    ``rows`` carries cell_id and the feature columns; work is per Arrow batch,
    so memory per task is bounded by the batch size, not the partition. This
    module is shipped to the Python workers by value (it needs only NumPy and
    pandas there), so executors need no copy of the package.
    """
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark = rows.sparkSession
    bc = spark.sparkContext.broadcast(trees)
    base = expected_value(trees)
    names = np.array(list(features))
    prepared = rows.select("cell_id", *[F.coalesce(F.col(f).cast("double"), F.lit(MISSING)).alias(f)
                                        for f in features])

    def attribute(batches):
        ens = bc.value
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[list(features)].to_numpy(dtype=float)
            phi = tree_shap_values(ens, x)
            k = len(features)
            yield pd.DataFrame({
                "cell_id": np.repeat(pdf["cell_id"].to_numpy(), k),
                "run_date": [run_date] * (len(pdf) * k),
                "feature_name": np.tile(names, len(pdf)),
                "shap_value": phi.reshape(-1),
                "base_value": np.full(len(pdf) * k, base)})

    return prepared.mapInPandas(attribute, SHAP_SCHEMA)
