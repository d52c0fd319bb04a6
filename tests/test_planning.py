"""Planning jobs against brute force: simulated towers, predicted coverage and the order of a capital plan."""

import random
from fractions import Fraction
from itertools import product

import pytest

from cellplan.plans import planning
from tests.compare import assert_same_rows, duckdb_frame


def test_simulated_towers_match_sql(spark, small_root):
    got = planning.run_simulation_features(spark, small_root)
    assert_same_rows(got, duckdb_frame(small_root, planning.SIMULATION_FEATURES_SQL), abs_tol=1e-7)
    radii = {round(r[0], 3) for r in got.select("sim_coverage_radius_km").distinct().collect()}
    assert radii <= {1.337, 2.457, 8.059}


def test_predicted_coverage_matches_sql(spark, small_root):
    assert_same_rows(planning.run_coverage_prediction(spark, small_root), duckdb_frame(small_root, planning.COVERAGE_PREDICTION_SQL), abs_tol=1e-7)


GRID = "cell_id string, market_id string, center_lat double, center_lon double"
MARKETS = "market_id string, density_tier string"


def test_coverage_is_summed_up_without_rows_for_pairs(spark):
    # Made-up cells and sectors for the test: served by two equal ones, in range of them only, and out of range.
    grid = spark.createDataFrame([("a", "m", 40.0, -83.0), ("b", "m", 40.3, -83.0), ("c", "m", 42.0, -83.0)], GRID)
    sectors = spark.createDataFrame([(i, "Active ", 40.001, -83.0, "700", 30.0, 46.0, None) for i in ("s2", "s1")],
                                    "sector_id string, status string, latitude double, longitude double, spectrum_band string, "
                                    "antenna_height_m double, transmit_power_dbm double, azimuth_deg double")
    got = planning.coverage_prediction(grid, spark.createDataFrame([("m", "urban")], MARKETS), sectors)
    assert sorted((r["cell_id"], r["best_sector_id"], r["serving_sectors"]) for r in got.collect()) == [("a", "s1", 2), ("b", "s1", 0), ("c", None, 0)]
    assert "ASIN" not in got._jdf.queryExecution().optimizedPlan().toString().upper()


def test_people_in_reach_are_summed_up_without_rows_for_pairs(spark):
    # Made-up cells and people for the test.
    grid = spark.createDataFrame([("a", "m", 40.0, -83.0), ("b", "m", 41.0, -83.0)], GRID)
    people = spark.createDataFrame([(1, "population", 40.0, -83.0, 5.0), (2, "population", 40.001, -83.0, None), (3, "population", 40.002, -83.0, 2.0)],
                                   "point_id long, kind string, latitude double, longitude double, weight double")
    towers = spark.createDataFrame([], "tower_id string, s_lat double, s_lon double")
    got = planning.simulation_features(grid, spark.createDataFrame([("m", "urban")], MARKETS), towers, people)
    assert sorted((r["cell_id"], r["sim_pop_reach"]) for r in got.collect()) == [("a", 7.0), ("b", 0.0)]
    assert "FlatMapCoGroupsInArrow" in got._jdf.queryExecution().optimizedPlan().toString()


BUILDS = "cell_id string, market_id string, intervention_type int, capex_usd double, predicted_annual_revenue_uplift_usd double"


def test_no_other_choice_earns_more_for_the_money(spark):
    rng = random.Random(3)
    # Made-up builds for the test, with equal prices, builds on one line and missing uplifts.
    builds = [(f"c{c}", "m", t, float(rng.randint(1, 6)), rng.choice([None, 0.0, *map(float, range(1, 9))])) for c in range(5) for t in (1, 2, 3, 4)]
    plan = sorted(planning.capital_plan(spark.createDataFrame(builds, BUILDS)).collect(), key=lambda r: r["step_order"])
    assert [r["step_order"] for r in plan] == list(range(1, len(plan) + 1))
    options = [[(0.0, 0.0)] + [(b[3], b[4]) for b in builds if b[0] == f"c{c}" and b[4]] for c in range(5)]
    totals = [(sum(o[0] for o in choice), sum(o[1] for o in choice)) for choice in product(*options)]
    chosen = {}
    for r in plan:
        assert chosen.get(r["cell_id"], 0) == r["replaces_type"]
        chosen[r["cell_id"]] = r["intervention_type"]
        picked = [b for b in builds if chosen.get(b[0]) == b[2]]
        assert r["cumulative_capex_usd"] == sum(b[3] for b in picked)
        assert r["cumulative_revenue_uplift_usd"] == sum(b[4] for b in picked)
        assert r["cumulative_revenue_uplift_usd"] == max(u for c, u in totals if c <= r["cumulative_capex_usd"])


def _steps(points):
    """Steps along the upper hull of (cents, cents, type) from (0, 0), always to the best uplift per cent."""
    at = (0, 0, 0)
    while True:
        better = [p for p in points if p[0] > at[0] and p[1] > at[1]]
        if not better:
            return
        best = max(better, key=lambda p: (Fraction(p[1] - at[1], p[0] - at[0]), p[0], -p[2]))
        yield at, best
        at = best


def test_capital_plan_of_all_builds(spark, root):
    cells = {}
    for b in duckdb_frame(root, planning.VIABLE_BUILDS_SQL).itertuples():
        if b.predicted_annual_revenue_uplift_usd == b.predicted_annual_revenue_uplift_usd:
            cells.setdefault(b.cell_id, []).append((round(b.capex_usd * 100), round(b.predicted_annual_revenue_uplift_usd * 100), b.intervention_type))
    want = sorted((-(new[1] - old[1]) / (new[0] - old[0]), cell, new[2], old[2]) for cell, points in cells.items() for old, new in _steps(points))
    got = planning.run_capital_plan(spark, root).orderBy("step_order").collect()
    assert [(r["cell_id"], r["intervention_type"], r["replaces_type"]) for r in got] == [w[1:] for w in want]
    assert [r["marginal_roi"] for r in got] == pytest.approx([-w[0] for w in want])
