"""Queries without an exact SQL answer, checked by their rules against brute force."""

import bisect
import datetime as dt

import pandas as pd

from cellplan.plans import monitoring, telemetry, validation
from cellplan.plans.telemetry import VALID_SAMPLES_SQL
from tests.compare import duckdb_frame


def _within_rank(sorted_vals, value, q):
    n = len(sorted_vals)
    lo = bisect.bisect_left(sorted_vals, value) + 1
    hi = bisect.bisect_right(sorted_vals, value)
    tol = max(1.0, 0.01 * n)
    return lo <= hi and hi >= q * n - tol and lo <= q * n + tol


def test_approximate_window_quantiles_follow_rank_rule(spark, small_root):
    got = telemetry.run_rf_kpis_approx(spark, small_root).toPandas()
    samples = duckdb_frame(small_root, VALID_SAMPLES_SQL + """,
        w AS (SELECT s.sector_id, s.rsrp_dbm, time_bucket(INTERVAL 1 MINUTE, s.event_ts) - k.k * INTERVAL 1 MINUTE AS ws
              FROM samples s CROSS JOIN (SELECT unnest(range(5)) AS k) k WHERE s.rsrp_dbm IS NOT NULL)
        SELECT sector_id, ws, list_sort(list(rsrp_dbm)) AS vals FROM w GROUP BY sector_id, ws""")
    exact = {(r.sector_id, pd.Timestamp(r.ws).tz_localize(None)): list(r.vals) for r in samples.itertuples()}
    assert len(got) == len(exact)
    for r in got.itertuples():
        vals = exact[(r.sector_id, pd.Timestamp(r.window_start))]
        assert r.sample_count == len(vals)
        for q, v in ((0.1, r.rsrp_p10_dbm), (0.5, r.rsrp_median_dbm), (0.9, r.rsrp_p90_dbm)):
            assert _within_rank(vals, v, q)


def test_score_distribution_follows_rank_rule(spark, root):
    from cellplan.plans.build_list import viable_builds
    dist = {r["market_id"]: r for r in monitoring.run_score_distribution(spark, root).collect()}
    scores = (viable_builds(spark, root, "2025-03-31").where("intervention_type = 1")
              .select("market_id", "coverage_opportunity_score").toPandas())
    for market, grp in scores.groupby("market_id"):
        vals = sorted(grp["coverage_opportunity_score"])
        row = dist[market]
        assert row["n_cells"] == len(vals)
        assert abs(row["mean_score"] - sum(vals) / len(vals)) < 1e-9
        for q, v in ((0.1, row["p10"]), (0.5, row["p50"]), (0.9, row["p90"])):
            assert _within_rank(vals, v, q)


def test_point_in_time_labels_brute_force(spark, small_root):
    got = validation.run_point_in_time_labels(spark, small_root).toPandas()
    snap = duckdb_frame(small_root, """
        SELECT cell_id, feature_date, coverage_gap_label FROM (
          SELECT *, row_number() OVER (PARTITION BY cell_id, feature_date ORDER BY created_at DESC) rn
          FROM cell_snapshot) WHERE rn = 1""")
    samples = duckdb_frame(small_root, VALID_SAMPLES_SQL + "\nSELECT cell_id, CAST(event_ts AS DATE) AS day FROM samples")
    by_cell = samples.groupby("cell_id")["day"].apply(list).to_dict()
    rows = {(r.cell_id, pd.Timestamp(r.feature_date).date()): r for r in got.itertuples()}
    assert len(rows) == len(snap)
    for r in snap.itertuples():
        t = pd.Timestamp(r.feature_date).date()
        later = snap[(snap.cell_id == r.cell_id) & snap.coverage_gap_label.notna()]
        later = later[[t <= pd.Timestamp(d).date() < t + dt.timedelta(days=180) for d in later.feature_date]]
        mine = rows[(r.cell_id, t)]
        if later.empty:
            assert pd.isna(mine.coverage_gap_label)
        else:
            first = later.sort_values("feature_date").iloc[0]
            assert mine.coverage_gap_label == first.coverage_gap_label
        days = [pd.Timestamp(d).date() for d in by_cell.get(r.cell_id, [])]
        inside = sum(t - dt.timedelta(days=90) <= d < t for d in days)
        assert (mine.inputs_in_lookback, mine.leaked_inputs) == (inside, len(days) - inside)
