"""Cube-bucketed spatial joins against brute force over all pairs."""

import math
import random

import pytest

from cellplan.functions.geo import EARTH_RADIUS_KM
from cellplan.operators import spatial as SP
from cellplan.plans.features import nearest_site_distance, radius_site_count, terrain_features


def _hav(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    dp, dl = math.radians(c - a), math.radians(d - b)
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))


@pytest.fixture(scope="module")
def layout(spark):
    rng = random.Random(7)
    # Made-up points for the test.
    pts = [(f"p{i}", 40 + rng.uniform(-0.5, 0.5), -83 + rng.uniform(-0.5, 0.5)) for i in range(120)]
    # Made-up sites for the test: clustered, duplicated positions and one far away.
    sites = [(f"s{i:03d}", 40 + rng.uniform(-0.3, 0.3), -83 + rng.uniform(-0.3, 0.3)) for i in range(40)]
    sites += [("s900", 40.1, -83.1), ("s901", 40.1, -83.1), ("s902", 45.0, -90.0)]
    return (spark.createDataFrame(pts, "pid string, lat double, lon double"),
            spark.createDataFrame(sites, "sid string, s_lat double, s_lon double"), pts, sites)


def test_nearest_equals_brute_force(spark, layout):
    p, s, pts, sites = layout
    got = {r["pid"]: (r["sid"], r["distance_km"]) for r in
           SP.nearest(p, s, ["pid"], [], "sid", 25.0, levels=(1.0, 4.0)).collect()}
    for pid, lat, lon in pts:
        best = min(((_hav(lat, lon, a, b), sid) for sid, a, b in sites), default=None)
        if best[0] <= 25.0:
            assert got[pid][0] == best[1]
            assert got[pid][1] == pytest.approx(best[0], abs=1e-9)
        else:
            assert pid not in got


def test_radius_pairs_equal_brute_force(spark, layout):
    p, s, pts, sites = layout
    got = {(r["pid"], r["sid"]) for r in SP.within_radius(p, s, 5.0).collect()}
    want = {(pid, sid) for pid, a, b in pts for sid, c, d in sites if _hav(a, b, c, d) <= 5.0}
    assert got == want


BOX = "market_id string, min_lat double, max_lat double, min_lon double, max_lon double"


def test_market_prefers_smallest_id(spark):
    boxes = spark.createDataFrame([("b", 0.0, 2.0, 0.0, 2.0), ("a", 1.0, 3.0, 1.0, 3.0)], BOX)
    df = spark.createDataFrame([(1, 1.5, 1.5), (2, 0.5, 0.5), (3, 2.0, 2.0), (4, 5.0, 5.0), (5, None, 1.0), (5, None, 1.0)],
                               "id int, latitude double, longitude double")
    got = sorted((r["id"], r["market_id"]) for r in SP.with_market(df, boxes).collect())
    assert got == [(1, "a"), (2, "b"), (3, "a"), (4, None), (5, None), (5, None)]


def test_market_of_points_among_many_markets(spark):
    rng = random.Random(11)
    # Made-up markets for the test: 20,000 boxes from a street to a continent in size, some of them single points.
    boxes = []
    for i in range(20000):
        lat, lon, size = rng.uniform(-80, 80), rng.uniform(-170, 170), rng.choice([0.0, 0.001, 0.1, 0.5, 1.0]) * rng.random()
        boxes.append((f"m{i:05d}", lat, lat + size, lon, lon + size * rng.random()))
    boxes.append(("z", -60.0, 60.0, -100.0, 100.0))
    points = [(i, b[1 + i % 2], b[3 + i // 2 % 2]) for i, b in enumerate(rng.sample(boxes, 150))]
    points += [(1000 + i, rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(150)]
    found = SP.with_market(spark.createDataFrame(points, "id int, latitude double, longitude double"), spark.createDataFrame(boxes, BOX))
    want = {i: min((b[0] for b in boxes if b[1] <= lat <= b[2] and b[3] <= lon <= b[4]), default=None) for i, lat, lon in points}
    assert {r["id"]: r["market_id"] for r in found.collect()} == want


def test_nearest_with_fewer_points_than_sites(spark, layout):
    p, s, pts, sites = layout
    few = p.where("pid IN ('p1', 'p2', 'p3')")
    got = {r["pid"]: r["sid"] for r in SP.nearest(few, s, ["pid"], [], "sid", None, levels=(2.0,)).collect()}
    for pid, lat, lon in pts[1:4]:
        assert got[pid] == min((_hav(lat, lon, a, b), sid) for sid, a, b in sites)[1]


def test_nearest_among_dense_sites_meets_few_of_them(spark, monkeypatch):
    rng = random.Random(5)
    # Made-up sites for the test: 20,000 in a town, some more in the country around it.
    sites = [(f"s{i:05d}", 40 + rng.uniform(0, 0.05), -83 + rng.uniform(0, 0.05)) for i in range(20000)]
    sites += [(f"t{i:05d}", 40 + rng.uniform(-1, 1), -83 + rng.uniform(-1, 1)) for i in range(100)]
    points = [(i, 40 + rng.uniform(0, 0.05), -83 + rng.uniform(0, 0.05)) for i in range(300)] + [(999, 40.5, -82.5)]
    met, pairs = [], SP._pairs
    monkeypatch.setattr(SP, "_pairs", lambda *a, **k: met.append(pairs(*a, **k)) or met[-1])
    found = SP.nearest(spark.createDataFrame(points, "pid int, lat double, lon double"),
                       spark.createDataFrame(sites, "sid string, s_lat double, s_lon double"), ["pid"], [], "sid", None)
    assert {r["pid"]: r["sid"] for r in found.collect()} == {i: min((_hav(a, b, c, d), sid) for sid, c, d in sites)[1] for i, a, b in points}
    assert met[0].count() < 100 * len(points)


@pytest.fixture
def pairs_met(monkeypatch):
    met, pairs = [], SP._pairs
    monkeypatch.setattr(SP, "_pairs", lambda *a, **k: met.append(pairs(*a, **k)) or met[-1])
    return met


def test_cells_meet_few_of_many_sites(spark, pairs_met):
    grid = spark.range(200).selectExpr("concat('c', id) AS cell_id", "40 + rand(1) / 20 AS center_lat", "-83 + rand(2) / 20 AS center_lon")
    roads = spark.range(20000).selectExpr("id AS point_id", "'road' AS kind", "40 + rand(3) / 20 AS latitude", "-83 + rand(4) / 20 AS longitude")
    towers = spark.createDataFrame([("t", 40.0, -83.0)], "tower_id string, s_lat double, s_lon double")
    assert nearest_site_distance(grid, towers, roads).where("dist_nearest_road_km < 1 AND dist_nearest_tower_km IS NOT NULL").count() == 200
    assert pairs_met[0].count() < 100 * 200


def test_points_meet_few_of_many_cells(spark, pairs_met):
    box = spark.createDataFrame([("m", 39.0, 41.0, -84.0, -82.0)], BOX)
    grid = spark.range(20000).selectExpr("'m' AS market_id", "concat('c', id) AS cell_id", "40 + rand(3) / 20 AS center_lat", "-83 + rand(4) / 20 AS center_lon")
    points = spark.range(200).selectExpr("id AS point_id", "40 + rand(1) / 20 AS latitude", "-83 + rand(2) / 20 AS longitude")
    assert SP.assign_cells(points, grid, box).where("distance_km < 1").count() == 200
    assert pairs_met[0].count() < 100 * 200


def test_samples_of_dense_cells_keep_their_medians(spark, pairs_met):
    box = spark.createDataFrame([("m", 39.0, 41.0, -84.0, -82.0)], BOX)
    grid = spark.range(10000).selectExpr("'m' AS market_id", "concat('c', id) AS cell_id", "40 + id % 100 / 2000 AS center_lat", "-83 + id div 100 / 2000 AS center_lon")
    samples = grid.selectExpr("cell_id AS of_cell", "center_lat + 0.0001 AS latitude", "center_lon AS longitude", "explode(array(1D, 2D, 9D)) AS elevation_m").selectExpr(
        "concat(of_cell, '-', elevation_m) AS sample_id", "*", "1D AS slope_deg", "1D AS clutter_index").where("of_cell LIKE 'c1%'")
    cells = SP.assign_cells(samples, grid, box, key="sample_id").join(samples, "sample_id")
    assert cells.where("cell_id != of_cell").count() == 0
    assert terrain_features(cells).where("terrain_elevation_m = 2").count() == samples.count() // 3
    assert pairs_met[0].count() < 100 * samples.count()


def test_totals_count_a_site_with_several_positions_once(spark, layout):
    p, s, pts, sites = layout
    for letters in (4, 3):  # with three letters of its name, a site has up to ten positions
        named = s.selectExpr(f"substring(sid, 1, {letters}) AS name", "s_lat", "s_lon", "1.0D AS n")
        got = {r["pid"]: r["n"] for r in SP.totals_within(p, named, "pid", "name", ["n"], 20.0).collect()}
        for pid, lat, lon in pts:
            assert got.get(pid, 0.0) == len({sid[:letters] for sid, a, b in sites if _hav(lat, lon, a, b) <= 20.0})


def _pairs_of_rows(df) -> bool:
    """Whether the plan joins points with sites row by row before it sums them up."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return "ASIN" in plan.upper()


def test_site_counts_make_no_rows_for_pairs(spark):
    # Made-up cells and towers for the test.
    grid = spark.createDataFrame([("a", 40.0, -83.0), ("b", 41.0, -83.0)], "cell_id string, center_lat double, center_lon double")
    towers = spark.createDataFrame([("t1", 40.0, -83.0), ("t1", 40.01, -83.0), ("t2", 40.0, -83.01)], "tower_id string, s_lat double, s_lon double")
    points = spark.createDataFrame([(1, "competitor_site", 40.0, -83.0), (2, "competitor_site", 40.0, -83.0)],
                                   "point_id long, kind string, latitude double, longitude double")
    got = radius_site_count(grid, towers, points)
    assert sorted(map(tuple, got.collect())) == [("a", 2.0, 1.0), ("b", 0.0, 0.0)]
    assert not _pairs_of_rows(got)
