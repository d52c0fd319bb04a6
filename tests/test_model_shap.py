"""TreeSHAP: additivity, agreement with brute-force Shapley values, and the trained model's laws."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors

from cellplan.operators import shap as SH


def _conditional_value(tree, x, subset, node=0):
    if tree["left"][node] < 0:
        return tree["value"][node]
    f = int(tree["feature"][node])
    left, right = int(tree["left"][node]), int(tree["right"][node])
    if f in subset:
        return _conditional_value(tree, x, subset, left if x[f] <= tree["threshold"][node] else right)
    c = tree["cover"][node]
    return (tree["cover"][left] / c * _conditional_value(tree, x, subset, left)
            + tree["cover"][right] / c * _conditional_value(tree, x, subset, right))


def _brute_force(trees, x, m):
    phi = np.zeros(m)
    for t in trees:
        for i in range(m):
            others = [j for j in range(m) if j != i]
            for k in range(len(others) + 1):
                for s in itertools.combinations(others, k):
                    w = math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m)
                    gain = _conditional_value(t, x, set(s) | {i}) - _conditional_value(t, x, set(s))
                    phi[i] += t["scale"] * w * gain
    return phi


@pytest.fixture(scope="module")
def small_ensemble(spark, tmp_path_factory):
    rng = random.Random(3)
    # Made-up training rows for the test, with a known interaction between features 1 and 2.
    rows = []
    for _ in range(400):
        x = [rng.uniform(0, 1) for _ in range(4)]
        label = float(x[0] + 0.5 * x[1] * x[2] + rng.uniform(-0.2, 0.2) > 0.8)
        rows.append((Vectors.dense(x), label, 1.0 + 2.0 * label))
    df = spark.createDataFrame(rows, ["features", "label", "w"])
    model = GBTClassifier(maxIter=6, maxDepth=3, seed=42, weightCol="w").fit(df)
    path = str(tmp_path_factory.mktemp("model") / "gbt")
    model.write().overwrite().save(path)
    return model, SH.read_ensemble(spark, path), df


def test_shap_equals_brute_force(small_ensemble):
    _, trees, _ = small_ensemble
    rng = np.random.default_rng(0)
    x = rng.uniform(0, 1, size=(6, 4))
    phi = SH.tree_shap_values(trees, x)
    for r in range(x.shape[0]):
        assert phi[r] == pytest.approx(_brute_force(trees, x[r], 4), abs=1e-9)


def test_shap_adds_up_to_model_log_odds(spark, small_ensemble):
    model, trees, df = small_ensemble
    sample = df.limit(50).toPandas()
    x = np.vstack([v.toArray() for v in sample["features"]])
    phi = SH.tree_shap_values(trees, x)
    base = SH.expected_value(trees)
    probs = [r["probability"][1] for r in model.transform(df.limit(50)).select("probability").collect()]
    logits = np.log(np.array(probs) / (1 - np.array(probs)))
    assert base + phi.sum(axis=1) == pytest.approx(logits, abs=1e-6)
    assert SH.predict_log_odds(trees, x) == pytest.approx(logits, abs=1e-6)
