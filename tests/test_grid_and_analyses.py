"""Native hex grid round trip, raw CSV reading, and Moran's I against a direct computation."""

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellplan.functions import hexgrid as H
from cellplan.plans import validation as V
from cellplan.sources import ingest as I


def test_market_grid_round_trip(spark):
    markets = spark.createDataFrame(
        [("m1", 8, 40.0, 40.1, -83.0, -82.9), ("m2", 7, 36.0, 36.2, -87.0, -86.8)],
        "market_id string, resolution long, min_lat double, max_lat double, min_lon double, max_lon double")
    grid = V.market_grid(markets)
    assert grid.count() == grid.select("cell_id").distinct().count() > 0
    assert grid.where("center_lat < 36.0 OR center_lat > 40.1").count() == 0
    for res in (7, 8):
        cells = grid.where(F.col("resolution") == res)
        back = cells.where(H.hex_cell(F.col("center_lat"), F.col("center_lon"), res) != F.col("cell_id"))
        assert back.count() == 0
    # Cell area: roughly the box area divided by the hexagon area.
    n8 = grid.where("market_id = 'm1'").count()
    box_km2 = (0.1 * 111.19) * (0.1 * 111.19 * math.cos(math.radians(40.05)))
    assert n8 == pytest.approx(box_km2 / (5.16 / 7), rel=0.25)


def test_read_inventory_csv(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))
    header = ",".join(I.INVENTORY_FIELDS)
    # Made-up export file for the test.
    lines = [header, "T1,T1-1,40.1,-82.9,30,700,40,10,2,m1,macro,active,2020-01-02",
             "T1,T1-2,40.1,-82.9,30,abc,40,10,2,m1,macro,active,2020-01-02"]
    with open(os.path.join(folder, "oss_inventory_20250302_000.csv"), "w") as f:
        f.write("\n".join(lines) + "\n")
    df = I.read_inventory_csv(spark, folder)
    rows = sorted(df.collect(), key=lambda r: r["line_no"])
    assert [r["line_no"] for r in rows] == [2, 3]
    assert rows[0]["export_file"] == "oss_inventory_20250302_000.csv" and rows[1]["spectrum_band"] == "abc"
    checked = I.validate_inventory(df).collect()
    assert all(r["error"] is None for r in checked)


def test_morans_i_matches_direct_computation(spark):
    # Made-up 6 x 6 patch of cells with a gradient value and two folds.
    cells, values = [], []
    for i in range(6):
        for j in range(6):
            cells.append((f"c{i}{j}", 8, "m", 40.0 + i * 0.004, -83.0 + j * 0.0053, "b"))
            values.append((f"c{i}{j}", float(i + (j % 2)), i // 3))
    grid = spark.createDataFrame(cells, "cell_id string, resolution long, market_id string, center_lat double, "
                                        "center_lon double, block_id string")
    vals = spark.createDataFrame(values, "cell_id string, value double, fold long")
    got = {r["scope"]: r for r in V.morans_i(vals, grid).collect()}
    spacing = math.sqrt(2 * (5.16 / 7) / (3 * math.sqrt(3))) * math.sqrt(3)
    from tests.test_spatial import _hav
    pos = {c[0]: (c[3], c[4]) for c in cells}
    x = {v[0]: v[1] for v in values}
    fold = {v[0]: v[2] for v in values}
    mean = np.mean(list(x.values()))
    num_all = num_cross = w_all = w_cross = 0.0
    for a in pos:
        for b in pos:
            if a != b and _hav(*pos[a], *pos[b]) <= 1.2 * spacing:
                prod = (x[a] - mean) * (x[b] - mean)
                w_all += 1
                num_all += prod
                if fold[a] != fold[b]:
                    w_cross += 1
                    num_cross += prod
    m2 = sum((v - mean) ** 2 for v in x.values())
    n = len(x)
    assert got["overall"]["n_pairs"] == w_all > 0
    assert got["overall"]["morans_i"] == pytest.approx(n * num_all / (w_all * m2))
    assert got["cross_fold"]["morans_i"] == pytest.approx(n * num_cross / (w_cross * m2))


def test_train_serve_parity_finds_changed_features(spark):
    from cellplan.registry import FEATURE_NAMES
    cols = ", ".join(f"{f} double" for f in FEATURE_NAMES)
    # Made-up feature rows for the test: c2 differs in one feature, c3 has a NULL on one side only.
    base = [0.0] * len(FEATURE_NAMES)
    changed = list(base)
    changed[3] = 1.0
    nulled = list(base)
    nulled[5] = None
    train = spark.createDataFrame([("c1", *base), ("c2", *base), ("c3", *base)], f"cell_id string, {cols}")
    serve = spark.createDataFrame([("c1", *base), ("c2", *changed), ("c3", *nulled), ("c4", *base)],
                                  f"cell_id string, {cols}")
    got = {r["cell_id"]: r["differing_features"] for r in V.train_serve_parity(train, serve).collect()}
    assert got == {"c2": [FEATURE_NAMES[3]], "c3": [FEATURE_NAMES[5]]}


def test_backtest_counts_hits(spark):
    sites = spark.createDataFrame([("t1", "c1", "m"), ("t2", "c2", "m"), ("t3", "c9", "m")],
                                  "tower_id string, cell_id string, market_id string")
    ranked = spark.createDataFrame([("c1", 5), ("c1", 200), ("c2", 150)], "cell_id string, roi_rank_in_market long")
    row = V.backtest_builds(sites, ranked, top_n=100).first()
    assert (row["new_sites"], row["ranked_sites"], row["hits_top_n"], row["best_rank"]) == (3, 2, 1, 5)
    assert abs(row["hit_rate"] - 1 / 3) < 1e-12
