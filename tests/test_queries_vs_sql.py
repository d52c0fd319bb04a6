"""Each query against its reference SQL evaluated by DuckDB over the same tables."""

import pytest

from cellplan.plans import build_list, features, ingest, monitoring, telemetry, training, weekly
from tests.compare import assert_same_rows, duckdb_frame

CASES = [
    (build_list, "run_snapshot_scan", "SNAPSHOT_SCAN_SQL"),
    (build_list, "run_scenario_candidates", "SCENARIO_CANDIDATES_SQL"),
    (build_list, "run_scenario_features", "SCENARIO_FEATURES_SQL"),
    (build_list, "run_opportunity_score", "OPPORTUNITY_SCORE_SQL"),
    (build_list, "run_roi_metrics", "ROI_METRICS_SQL"),
    (build_list, "run_viable_interventions", "VIABLE_INTERVENTIONS_SQL"),
    (build_list, "run_roi_rank_market", "ROI_RANK_MARKET_SQL"),
    (build_list, "run_roi_rank_global", "ROI_RANK_GLOBAL_SQL"),
    (build_list, "run_ranked_list", "RANKED_LIST_SQL"),
    (build_list, "run_output_volume_gate", "OUTPUT_VOLUME_GATE_SQL"),
    (monitoring, "run_feature_contract_check", "FEATURE_CONTRACT_CHECK_SQL"),
    (monitoring, "run_completeness_gate", "COMPLETENESS_GATE_SQL"),
    (monitoring, "run_feature_stats", "FEATURE_STATS_SQL"),
    (monitoring, "run_feature_drift", "FEATURE_DRIFT_SQL"),
    (telemetry, "run_telemetry_parse", "TELEMETRY_PARSE_SQL"),
    (telemetry, "run_rf_sliding_kpis", "RF_SLIDING_KPIS_SQL"),
    (telemetry, "run_rf_signal_quantiles", "RF_SIGNAL_QUANTILES_SQL"),
    (telemetry, "run_rf_weak_signal_share", "RF_WEAK_SIGNAL_SHARE_SQL"),
    (telemetry, "run_rf_dropped_call_rate", "RF_DROPPED_CALL_RATE_SQL"),
    (telemetry, "run_rf_throughput_ratio", "RF_THROUGHPUT_RATIO_SQL"),
    (telemetry, "run_rf_lookback_features", "RF_LOOKBACK_FEATURES_SQL"),
    (ingest, "run_subscriber_current", "SUBSCRIBER_CURRENT_SQL"),
    (training, "run_labeled_training_set", "LABELED_TRAINING_SET_SQL"),
    (training, "run_feature_matrix", "FEATURE_MATRIX_SQL"),
    (training, "run_spatial_block_folds", "SPATIAL_BLOCK_FOLDS_SQL"),
    (training, "run_fold_split", "FOLD_SPLIT_SQL"),
    (training, "run_fold_report", "FOLD_REPORT_SQL"),
    (training, "run_training_profile", "TRAINING_PROFILE_SQL"),
    (training, "run_threshold_metrics", "THRESHOLD_METRICS_SQL"),
    (training, "run_ranking_metrics", "RANKING_METRICS_SQL"),
    (training, "run_recall_gate", "RECALL_GATE_SQL"),
    (training, "run_metrics_by_tier", "METRICS_BY_TIER_SQL"),
    (features, "run_market_assign", "MARKET_ASSIGN_SQL"),
    (features, "run_cell_assign", "CELL_ASSIGN_SQL"),
    (features, "run_nearest_site_distance", "NEAREST_SITE_DISTANCE_SQL"),
    (features, "run_radius_site_count", "RADIUS_SITE_COUNT_SQL"),
    (features, "run_area_density", "AREA_DENSITY_SQL"),
    (features, "run_business_features", "BUSINESS_FEATURES_SQL"),
    (features, "run_terrain_features", "TERRAIN_FEATURES_SQL"),
    (features, "run_constraint_flags", "CONSTRAINT_FLAGS_SQL"),
    (weekly, "run_site_what_if", "SITE_WHAT_IF_SQL"),
    (telemetry, "run_sector_kpi_daily", "SECTOR_KPI_DAILY_SQL"),
    (build_list, "run_market_investment_summary", "MARKET_INVESTMENT_SUMMARY_SQL"),
    (telemetry, "run_interference_hotspots", "INTERFERENCE_HOTSPOTS_SQL"),
]

UNSTAMPED = [
    (ingest, "run_inventory_ingest", "INVENTORY_INGEST_UNSTAMPED_SQL"),
    (ingest, "run_inventory_current", "INVENTORY_CURRENT_UNSTAMPED_SQL"),
    (ingest, "run_commercial_ingest", "COMMERCIAL_INGEST_UNSTAMPED_SQL"),
    (ingest, "run_geospatial_ingest", "GEOSPATIAL_INGEST_UNSTAMPED_SQL"),
]


@pytest.mark.parametrize("module,fn,sql", CASES, ids=[c[1] for c in CASES])
def test_query_matches_sql(spark, small_root, module, fn, sql):
    assert_same_rows(getattr(module, fn)(spark, small_root), duckdb_frame(small_root, getattr(module, sql)),
                     abs_tol=1e-7)


@pytest.mark.parametrize("module,fn,sql", UNSTAMPED, ids=[c[1] for c in UNSTAMPED])
def test_ingest_matches_sql_without_load_stamp(spark, small_root, module, fn, sql):
    got = getattr(module, fn)(spark, small_root)
    assert got.where("ingested_at IS NULL").count() == 0
    assert_same_rows(got.drop("ingested_at"), duckdb_frame(small_root, getattr(module, sql)))


@pytest.mark.parametrize("module,fn,sql", [CASES[8], CASES[15], CASES[34]], ids=["ranked_list", "sliding", "nearest"])
def test_larger_scale(spark, root, module, fn, sql):
    assert_same_rows(getattr(module, fn)(spark, root), duckdb_frame(root, getattr(module, sql)), abs_tol=1e-7)


def test_ranked_build_list_matches_sql_and_reruns_identically(spark, small_root):
    first = build_list.run_ranked_build_list(spark, small_root)
    expected = duckdb_frame(small_root, build_list.RANKED_BUILD_LIST_NO_STAMP_SQL)
    assert_same_rows(first.drop("scored_at"), expected)
    assert first.select("scored_at").distinct().count() == 1
    before = sorted(tuple(r) for r in first.drop("scored_at").collect())
    again = build_list.run_ranked_build_list(spark, small_root)
    assert sorted(tuple(r) for r in again.drop("scored_at").collect()) == before


def test_inventory_rejects_errors_match_sql(spark, small_root):
    got = ingest.run_inventory_rejects(spark, small_root).select("domain", "error")
    assert_same_rows(got, duckdb_frame(small_root, ingest.INVENTORY_REJECT_ERRORS_SQL))


def test_valid_plus_rejected_equals_input(spark, root):
    rows = {r["domain"]: r for r in ingest.run_rowcount_reconcile(spark, root).collect()}
    assert set(rows) == {"network_inventory", "rf_performance", "customer_commercial", "geospatial_external"}
    for r in rows.values():
        assert r["source_rows"] == r["curated_rows"] + r["rejected_rows"]
        assert r["passed"]


def test_dead_letter_summary_adds_up_to_rejected_rows(spark, small_root):
    summary = {}
    for r in ingest.run_dead_letter_summary(spark, small_root).collect():
        summary[r["domain"]] = summary.get(r["domain"], 0) + r["rejected_rows"]
    for r in ingest.run_rowcount_reconcile(spark, small_root).collect():
        assert summary.get(r["domain"], 0) == r["rejected_rows"]
