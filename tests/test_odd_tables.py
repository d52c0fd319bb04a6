"""Queries over the small tables with NULLs, repeated rows and repeated keys."""

import os

import pytest

from cellplan.plans import build_list, features, ingest, monitoring, telemetry, training
from tests.compare import assert_same_rows, duckdb_frame

ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")

CASES = [
    (build_list, "run_snapshot_scan", "SNAPSHOT_SCAN_SQL"),
    (build_list, "run_roi_metrics", "ROI_METRICS_SQL"),
    (build_list, "run_roi_rank_global", "ROI_RANK_GLOBAL_SQL"),
    (monitoring, "run_feature_contract_check", "FEATURE_CONTRACT_CHECK_SQL"),
    (monitoring, "run_feature_drift", "FEATURE_DRIFT_SQL"),
    (telemetry, "run_telemetry_parse", "TELEMETRY_PARSE_SQL"),
    (telemetry, "run_rf_signal_quantiles", "RF_SIGNAL_QUANTILES_SQL"),
    (ingest, "run_subscriber_current", "SUBSCRIBER_CURRENT_SQL"),
    (training, "run_ranking_metrics", "RANKING_METRICS_SQL"),
    (training, "run_recall_gate", "RECALL_GATE_SQL"),
    (features, "run_cell_assign", "CELL_ASSIGN_SQL"),
    (features, "run_nearest_site_distance", "NEAREST_SITE_DISTANCE_SQL"),
    (features, "run_area_density", "AREA_DENSITY_SQL"),
    (features, "run_business_features", "BUSINESS_FEATURES_SQL"),
]


@pytest.mark.parametrize("module,fn,sql", CASES, ids=[c[1] for c in CASES])
def test_odd_tables(spark, module, fn, sql):
    assert_same_rows(getattr(module, fn)(spark, ODD), duckdb_frame(ODD, getattr(module, sql)), abs_tol=1e-7)


def test_odd_inventory(spark):
    got = ingest.run_inventory_ingest(spark, ODD).drop("ingested_at")
    assert_same_rows(got, duckdb_frame(ODD, ingest.INVENTORY_INGEST_UNSTAMPED_SQL))
