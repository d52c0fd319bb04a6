"""Assembled outputs agree with their parts: snapshot families, latest scores and explanations."""

from pyspark.sql import functions as F

from cellplan.plans import build_list, features, monitoring
from tests.compare import assert_same_rows, duckdb_frame


def test_snapshot_build_equals_its_families(spark, small_root):
    snap = features.run_feature_snapshot_build(spark, small_root)
    grid = spark.read.parquet(f"{small_root}/grid_cells.parquet")
    assert snap.count() == grid.count() == snap.select("cell_id").distinct().count()
    parts = [features.run_nearest_site_distance(spark, small_root), features.run_radius_site_count(spark, small_root),
             features.run_business_features(spark, small_root), features.run_terrain_features(spark, small_root),
             features.run_constraint_flags(spark, small_root)]
    for part in parts:
        cols = [c for c in part.columns if c != "cell_id"]
        joined = snap.select("cell_id", *[F.col(c).alias(f"s_{c}") for c in cols]).join(part, "cell_id", "left")
        mismatch = joined.where(" OR ".join(f"NOT (s_{c} <=> {c})" for c in cols))
        assert mismatch.count() == 0, cols


def test_latest_cell_score_matches_sql(spark, small_root):
    got = monitoring.run_latest_cell_score(spark, small_root)
    assert got.where(~F.col("scored_at").rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$")).count() == 0
    sql = f"""WITH {build_list.CURRENT_SNAPSHOT_SQL},
    c AS (SELECT cell_id, market_id, feature_date,
            {build_list._round_sql(build_list.STAND_IN_P_SQL + ' * 100e0', 1)} AS coverage_opportunity_score
          FROM current_snapshot WHERE is_regulatory_constrained = FALSE)
    SELECT cell_id, market_id, feature_date AS scenario_date, coverage_opportunity_score FROM (
      SELECT *, row_number() OVER (PARTITION BY cell_id ORDER BY feature_date DESC) AS rn FROM c) WHERE rn = 1"""
    assert_same_rows(got.drop("scored_at"), duckdb_frame(small_root, sql))


def test_coverage_holes_agree_with_flags(spark, small_root):
    holes = {r["cell_id"] for r in features.run_coverage_hole_report(spark, small_root).collect()}
    flagged = {r["cell_id"] for r in features.run_constraint_flags(spark, small_root).where("has_coverage_hole").collect()}
    assert holes == flagged
