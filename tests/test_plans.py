"""Physical-plan properties: pushed filters, pruned columns, JVM-only execution, no single-task windows."""

from cellplan.plans import build_list, features, ingest, monitoring, telemetry, validation


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")


def test_snapshot_date_filter_and_pruning_reach_the_scan(spark, small_root):
    df = build_list.run_roi_metrics(spark, small_root)
    text = df._jdf.queryExecution().toString()
    assert "EqualTo(feature_date,2025-03-31)" in text
    scans = [line for line in text.split("\n") if "FileScan parquet" in line]
    assert scans and all("terrain_slope_deg" not in line for line in scans)


def test_scenario_roi_has_one_shuffle(spark, small_root):
    df = build_list.run_roi_metrics(spark, small_root)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def _single_partition_inputs(plan: str) -> list[str]:
    lines = plan.split("\n")
    return [lines[i + 1].strip() for i, line in enumerate(lines) if "Exchange SinglePartition" in line]


def test_ranks_gather_only_bounded_tables(spark, small_root):
    # A single partition may only collect per-bucket totals (at most groups x buckets rows)
    # or the buffers of a global aggregate, never row-level data.
    for df in (build_list.run_roi_rank_global(spark, small_root), build_list.run_roi_rank_market(spark, small_root)):
        for child in _single_partition_inputs(_plan(df)):
            assert "Aggregate" in child and ("_b#" in child or "keys=[]" in child), child


def test_no_python_outside_attributions(spark, small_root):
    for df in (telemetry.run_rf_sliding_kpis(spark, small_root), telemetry.run_telemetry_parse(spark, small_root),
               build_list.run_ranked_list(spark, small_root), monitoring.run_feature_drift(spark, small_root),
               features.run_radius_site_count(spark, small_root)):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES)


def test_messages_are_sorted_once(spark, small_root):
    plan = telemetry.run_telemetry_parse(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [message_id") == 1


def test_exact_quantiles_aggregate_partially(spark, small_root):
    plan = _plan(telemetry.run_rf_signal_quantiles(spark, small_root))
    assert "partial_percentile" in plan and "collect_list" not in plan


def test_lookback_reads_only_its_days(spark, small_root):
    df = telemetry.run_rf_lookback_features(spark, small_root)
    text = df._jdf.queryExecution().toString()
    scans = [line for line in text.split("\n") if "FileScan parquet" in line]
    assert scans and all("PartitionFilters: [isnotnull(event_date" in line for line in scans)


def test_freshness_and_features_do_not_decode_again(spark, small_root):
    telemetry.run_rf_lookback_features(spark, small_root)
    for df in (ingest.run_freshness_gate(spark, small_root), telemetry.run_rf_sliding_kpis(spark, small_root),
               validation.run_point_in_time_labels(spark, small_root)):
        assert "from_json" not in df._jdf.queryExecution().toString()


def test_labels_read_each_cell_in_one_pass(spark, small_root):
    assert "Join" not in _plan(validation.run_point_in_time_labels(spark, small_root))
