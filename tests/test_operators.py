"""Hand-worked cases and boundaries of the operators, on small rows built here."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cellplan.functions.numeric import round_half_away
from cellplan.operators import quality as Q
from cellplan.operators import roi as R
from cellplan.operators.scenario import scenario_features
from cellplan.registry import FEATURE_NAMES, FEATURES


def _candidate(spark, **values):
    cols = {f: None for f in FEATURE_NAMES}
    cols.update(values)
    types = {f.name: f.dtype for f in FEATURES}
    schema = "cell_id string, market_id string, scenario_date date, " + ", ".join(
        f"{f} {types[f]}" for f in FEATURE_NAMES)
    row = ("c1", "m1", dt.date(2025, 3, 31), *[cols[f] for f in FEATURE_NAMES])
    return spark.createDataFrame([row], schema)


def test_registry_shape():
    assert len(FEATURE_NAMES) == 33 and len(set(FEATURE_NAMES)) == 33
    assert {f.family for f in FEATURES} == {"distance", "density", "rf", "business", "simulation", "terrain", "flags"}


def test_scenario_rewrites(spark):
    cand = _candidate(spark, dist_nearest_tower_km=2.0, tower_density_5km=3.0, rsrp_median_dbm=None,
                      weak_signal_pct=0.5, dist_nearest_fiber_km=0.4, sim_coverage_radius_km=1.5)
    rows = {r["intervention_type"]: r for r in scenario_features(cand).collect()}
    assert [rows[t]["capex_usd"] for t in range(5)] == [0.0, 350000.0, 45000.0, 80000.0, 120000.0]
    assert (rows[1]["dist_nearest_tower_km"], rows[1]["tower_density_5km"], rows[1]["rsrp_median_dbm"],
            rows[1]["weak_signal_pct"]) == (0.5, 4.0, -105.0, 0.0)
    assert rows[2]["dist_nearest_tower_km"] == pytest.approx(1.7) and rows[2]["tower_density_5km"] == 3.5
    assert rows[2]["rsrp_median_dbm"] == -109.0 and rows[2]["weak_signal_pct"] == pytest.approx(0.1)
    assert rows[3]["rsrp_median_dbm"] == -112.0 and rows[3]["weak_signal_pct"] == pytest.approx(0.3)
    assert rows[4]["dist_nearest_fiber_km"] == 0.1 and rows[4]["rsrp_median_dbm"] is None
    assert rows[0]["rsrp_median_dbm"] is None and rows[0]["dist_nearest_tower_km"] == 2.0


def test_null_operand_of_max_gives_null(spark):
    cand = _candidate(spark, dist_nearest_tower_km=2.0, sim_coverage_radius_km=None)
    rows = {r["intervention_type"]: r for r in scenario_features(cand).collect()}
    assert rows[1]["dist_nearest_tower_km"] is None


def test_roi_worked_example(spark):
    probs = {0: 0.40, 1: 0.75, 2: 0.49, 3: 0.56, 4: 0.30}
    capex = {0: 0.0, 1: 350000.0, 2: 45000.0, 3: 80000.0, 4: 120000.0}
    df = spark.createDataFrame(
        [("c1", "m1", dt.date(2025, 3, 31), t, capex[t], p, 10000.0) for t, p in probs.items()],
        "cell_id string, market_id string, scenario_date date, intervention_type long, capex_usd double, "
        "predicted_gap_score double, revenue_per_km2 double")
    viable = R.viable_interventions(R.roi_metrics(R.opportunity_score(df)))
    ranked = {r["intervention_type"]: r for r in R.rank_roi(viable).collect()}
    assert set(ranked) == {1, 2, 3}
    assert ranked[1]["score_uplift"] == pytest.approx(35) and ranked[1]["predicted_annual_revenue_uplift_usd"] == 42000
    assert ranked[2]["roi_ratio"] == pytest.approx(0.24) and ranked[3]["roi_ratio"] == pytest.approx(0.24)
    assert ranked[1]["roi_ratio"] == pytest.approx(0.12)
    assert ranked[1]["intervention_name"] == "macro_tower"
    assert ranked[2]["roi_rank_in_market"] + ranked[3]["roi_rank_in_market"] >= 2
    assert ranked[1]["roi_rank_in_market"] == 3


def test_rounding_is_half_away_from_zero(spark):
    df = spark.createDataFrame([(0.25,), (-0.25,), (-0.04,), (1.05,)], "x double")
    got = [r[0] for r in df.select(round_half_away(F.col("x"), 1)).collect()]
    assert got == [0.3, -0.3, 0.0, 1.1]
    assert str(got[2]) == "0.0"


def _blocks(spark, n):
    return spark.createDataFrame([(f"c{i}", f"b{i:02d}") for i in range(n)], "cell_id string, block_id string")


def test_contract_errors_order_and_blank(spark):
    df = spark.createDataFrame([("  ", None, None, 7, dt.datetime(2025, 1, 1))],
                               "cell_id string, feature_date date, market_id string, resolution long, created_at timestamp")
    errors = Q.feature_contract_check(df).first()["errors"]
    assert errors == ["cell_id is required but null", "feature_date is required but null",
                      "market_id is required but null"]
