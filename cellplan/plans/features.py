"""Feature families per grid cell and the assembled 40-column snapshot.

Families: distances to the nearest sites, site counts within 5 km, area
densities, commercial features, terrain and constraint flags, plus the RF
lookback features. Each family is aggregated by ``cell_id``; the snapshot is
a chain of left joins from the grid on that key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellplan.functions.geo import cell_area_km2
from cellplan.functions.quantiles import exact_median
from cellplan.operators import spatial as SP
from cellplan.operators.snapshot import snapshot_on
from cellplan.operators.value_counts import lookback_features
from cellplan.plans.config import DEFAULTS, warehouse_for
from cellplan.plans.ingest import INVENTORY_VALIDATED_SQL, inventory_current
from cellplan.plans.sample_store import stored_value_counts
from cellplan.registry import SNAPSHOT_COLUMNS
from cellplan.sources import ingest as I
from cellplan.sources.sinks import read_partition, replace_value
from cellplan.sources.tables import read_table

SITE_FAMILIES = {"competitor_site": "competitor", "road": "road", "residential": "residential", "fiber": "fiber"}
DISTANCE_COLUMNS = {"tower": "dist_nearest_tower_km", "competitor": "dist_nearest_competitor_km",
                    "road": "dist_nearest_road_km", "residential": "dist_nearest_residential_km",
                    "fiber": "dist_nearest_fiber_km"}
NODATA_ELEVATION = -9999.0


def _t(spark, root, name):
    return read_table(spark, root, name)


def active_towers(current_inventory: DataFrame) -> DataFrame:
    """Distinct (tower_id, position) of current sectors whose status is active."""
    return (current_inventory.where(F.lower(F.trim(F.col("status"))) == "active")
            .select("tower_id", F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lon")).distinct())


def point_sites(points: DataFrame) -> DataFrame:
    """(family, site_ref, s_lat, s_lon) for competitor, road, residential and fibre points."""
    kind = I.normalized_kind(F.col("kind"))
    fam = F.lit(None).cast("string")
    for k, f in SITE_FAMILIES.items():
        fam = F.when(kind == k, F.lit(f)).otherwise(fam)
    return (points.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .select(fam.alias("family"), F.col("point_id").cast("string").alias("site_ref"),
                    F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lon"))
            .where(F.col("family").isNotNull()))


def nearest_site_distance(grid: DataFrame, towers: DataFrame, points: DataFrame, max_km: float = 50.0) -> DataFrame:
    """Per cell, km to the nearest site of each family (NULL when none within max_km)."""
    sites = towers.select(F.lit("tower").alias("family"), F.col("tower_id").alias("site_ref"), "s_lat", "s_lon") \
        .unionByName(point_sites(points))
    families = F.array(*[F.lit(f) for f in DISTANCE_COLUMNS])
    cells = grid.select("cell_id", F.col("center_lat").alias("lat"), F.col("center_lon").alias("lon"),
                        F.explode(families).alias("family"))
    best = SP.nearest(cells, sites, ["cell_id"], ["family"], "site_ref", max_km)
    wide = best.groupBy("cell_id").agg(*[F.min(F.when(F.col("family") == f, F.col("distance_km"))).alias(c)
                                         for f, c in DISTANCE_COLUMNS.items()])
    return grid.select("cell_id").join(wide, "cell_id", "left").select("cell_id", *DISTANCE_COLUMNS.values())


def tower_distance(grid: DataFrame, towers: DataFrame, max_km: float = 50.0) -> DataFrame:
    """(cell_id, dist_nearest_tower_km) of the cells with a tower within max_km."""
    cells = grid.select("cell_id", F.col("center_lat").alias("lat"), F.col("center_lon").alias("lon"))
    best = SP.nearest(cells, towers.withColumnRenamed("tower_id", "site_ref"), ["cell_id"], [], "site_ref", max_km)
    return best.select("cell_id", F.col("distance_km").alias("dist_nearest_tower_km"))


def radius_site_count(grid: DataFrame, towers: DataFrame, points: DataFrame, radius_km: float = 5.0) -> DataFrame:
    """Per cell, distinct towers and distinct competitor positions within radius_km (inclusive)."""
    comp = (point_sites(points).where(F.col("family") == "competitor").select("s_lat", "s_lon").distinct()
            .select(F.concat_ws(",", F.lit("competitor"), F.col("s_lat").cast("string"), F.col("s_lon").cast("string")).alias("site_ref"),
                    "s_lat", "s_lon", F.lit(0.0).alias("_t"), F.lit(1.0).alias("_c")))
    sites = (towers.where(F.col("tower_id").isNotNull())
             .select(F.concat_ws(",", F.lit("tower"), "tower_id").alias("site_ref"), "s_lat", "s_lon", F.lit(1.0).alias("_t"), F.lit(0.0).alias("_c"))
             .unionByName(comp))
    cells = grid.select("cell_id", F.col("center_lat").alias("lat"), F.col("center_lon").alias("lon")).distinct()
    counts = SP.totals_within(cells, sites, "cell_id", "site_ref", ["_t", "_c"], radius_km)
    return grid.select("cell_id").join(counts, "cell_id", "left").select(
        "cell_id", F.coalesce(F.col("_t"), F.lit(0.0)).alias("tower_density_5km"),
        F.coalesce(F.col("_c"), F.lit(0.0)).alias("competitor_density_5km"))


def area_density(grid: DataFrame, assigned_points: DataFrame, current_accounts: DataFrame) -> DataFrame:
    """Population, active subscribers and buildings per km2 of each cell (0 when none).

    ``assigned_points``: (cell_id, kind, weight) of points mapped to cells.
    """
    kind = I.normalized_kind(F.col("kind"))
    pts = assigned_points.groupBy("cell_id").agg(
        F.sum(F.when(kind == "population", F.coalesce(F.col("weight"), F.lit(0.0)))).alias("_pop"),
        F.count_if(kind == "building").alias("_bld"))
    subs = (current_accounts.where(~F.coalesce(F.col("churned"), F.lit(False)))
            .groupBy("cell_id").agg(F.count(F.lit(1)).alias("_subs")))
    area = cell_area_km2(F.col("resolution"))
    return (grid.select("cell_id", "resolution").join(pts, "cell_id", "left").join(subs, "cell_id", "left")
            .select("cell_id",
                    (F.coalesce(F.col("_pop"), F.lit(0.0)) / area).alias("pop_density_per_km2"),
                    (F.coalesce(F.col("_subs"), F.lit(0)).cast("double") / area).alias("subscriber_density_per_km2"),
                    (F.coalesce(F.col("_bld"), F.lit(0)).cast("double") / area).alias("building_density_per_km2")))


def business_features(grid: DataFrame, current_accounts: DataFrame) -> DataFrame:
    """Commercial features of each cell with accounts; no subscriber identity leaves the aggregate."""
    nps = F.col("nps_score")
    valid_nps = nps.between(0, 10)
    agg = current_accounts.groupBy("cell_id").agg(
        F.sum("monthly_revenue_usd").alias("_rev"),
        F.avg("monthly_revenue_usd").alias("_arpu"),
        F.try_divide(F.count_if(F.col("churned") == F.lit(True)).cast("double"), F.count("churned")).alias("churn_rate"),
        F.try_divide(F.lit(1000.0) * F.sum("complaints_90d"), F.count("complaints_90d")).alias("complaint_rate_per_1k"),
        F.try_divide(F.count_if(valid_nps & (nps >= 9)).cast("double"), F.count_if(valid_nps)).alias("nps_promoter_pct"),
        F.try_divide(F.count_if(valid_nps & (nps <= 6)).cast("double"), F.count_if(valid_nps)).alias("nps_detractor_pct"))
    tier = (F.when(F.col("_arpu") < 40, F.lit(1)).when(F.col("_arpu") < 70, F.lit(2))
            .when(F.col("_arpu").isNotNull(), F.lit(3))).cast("long")
    return (agg.join(grid.select("cell_id", "resolution"), "cell_id")
            .select("cell_id", (F.col("_rev") / cell_area_km2(F.col("resolution"))).alias("revenue_per_km2"),
                    "churn_rate", "complaint_rate_per_1k", "nps_promoter_pct", "nps_detractor_pct",
                    tier.alias("arpu_tier")))


def terrain_features(assigned_samples: DataFrame) -> DataFrame:
    """Median elevation (no-data excluded), mean slope and mean clutter per cell with samples."""
    rows = assigned_samples.withColumn(
        "elevation_m", F.when(F.col("elevation_m") != F.lit(NODATA_ELEVATION), F.col("elevation_m")))
    return rows.groupBy("cell_id").agg(exact_median("elevation_m").alias("terrain_elevation_m"),
                                       F.avg("slope_deg").alias("terrain_slope_deg"),
                                       F.avg("clutter_index").alias("urban_clutter_index"))


def constraint_flags(grid: DataFrame, zone_cells: DataFrame, tower_distance: DataFrame,
                     range_km: float = 2.0) -> DataFrame:
    """Cell in any regulatory zone; no active tower within range_km."""
    zoned = zone_cells.select("cell_id").distinct().withColumn("_z", F.lit(True))
    d = F.col("dist_nearest_tower_km")
    return (grid.select("cell_id").join(zoned, "cell_id", "left").join(tower_distance, "cell_id", "left")
            .select("cell_id", F.coalesce(F.col("_z"), F.lit(False)).alias("is_regulatory_constrained"),
                    (d.isNull() | (d > F.lit(range_km))).alias("has_coverage_hole")))


# ---- jobs ------------------------------------------------------------------------------------


def _current_accounts(spark, root):
    return I.current_accounts(_t(spark, root, "subscriber_accounts"))


def run_market_assign(spark: SparkSession, root: str) -> DataFrame:
    """Market whose box holds each point (smallest id on overlap, NULL outside every box)."""
    pts = _t(spark, root, "geo_points").where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return SP.with_market(pts.select("point_id", "latitude", "longitude"), _t(spark, root, "markets")).select("point_id", "market_id")


def run_cell_assign(spark: SparkSession, root: str) -> DataFrame:
    """Nearest grid cell of each point within its market."""
    return SP.assign_cells(_t(spark, root, "geo_points"), _t(spark, root, "grid_cells"), _t(spark, root, "markets"))


def _towers(spark, root):
    return active_towers(inventory_current(spark, root))


def run_nearest_site_distance(spark: SparkSession, root: str, max_km: float = 50.0) -> DataFrame:
    """Distances from each cell centre to the nearest site of five families."""
    return nearest_site_distance(_t(spark, root, "grid_cells"), _towers(spark, root), _t(spark, root, "geo_points"),
                                 max_km)


def run_radius_site_count(spark: SparkSession, root: str, radius_km: float = 5.0) -> DataFrame:
    """Distinct towers and competitor sites within 5 km of each cell centre."""
    return radius_site_count(_t(spark, root, "grid_cells"), _towers(spark, root), _t(spark, root, "geo_points"),
                             radius_km)


def _assigned_points(spark, root):
    pts = _t(spark, root, "geo_points")
    cells = SP.assign_cells(pts, _t(spark, root, "grid_cells"), _t(spark, root, "markets"))
    return cells.join(pts.select("point_id", "kind", "weight"), "point_id")


def run_area_density(spark: SparkSession, root: str) -> DataFrame:
    """Population, subscribers and buildings per km2 for every cell."""
    return area_density(_t(spark, root, "grid_cells"), _assigned_points(spark, root), _current_accounts(spark, root))


def run_business_features(spark: SparkSession, root: str) -> DataFrame:
    """Commercial features per cell from current accounts."""
    return business_features(_t(spark, root, "grid_cells"), _current_accounts(spark, root))


def _assigned_terrain(spark, root):
    samples_df = _t(spark, root, "terrain_samples")
    cells = SP.assign_cells(samples_df, _t(spark, root, "grid_cells"), _t(spark, root, "markets"), key="sample_id")
    return cells.join(samples_df.select("sample_id", "elevation_m", "slope_deg", "clutter_index"), "sample_id")


def run_terrain_features(spark: SparkSession, root: str) -> DataFrame:
    """Terrain statistics per cell with assigned samples."""
    return terrain_features(_assigned_terrain(spark, root))


def run_constraint_flags(spark: SparkSession, root: str, range_km: float = 2.0) -> DataFrame:
    """Regulatory-zone and coverage-hole flags per cell."""
    grid = _t(spark, root, "grid_cells")
    return constraint_flags(grid, _t(spark, root, "constraint_cells"), tower_distance(grid, _towers(spark, root), range_km), range_km)


def build_snapshot(spark: SparkSession, root: str, feature_date) -> DataFrame:
    """All families joined into the 40-column snapshot of one feature date (in memory)."""
    if isinstance(feature_date, str):
        feature_date = dt.date.fromisoformat(feature_date)
    grid = _t(spark, root, "grid_cells")
    dist = run_nearest_site_distance(spark, root)
    counts = run_radius_site_count(spark, root)
    dens = run_area_density(spark, root).drop("tower_density_5km", "competitor_density_5km")
    rf = lookback_features(stored_value_counts(spark, root), feature_date).drop("feature_date")
    biz = run_business_features(spark, root)
    terrain = run_terrain_features(spark, root)
    zoned = _t(spark, root, "constraint_cells").select("cell_id").distinct().withColumn("_z", F.lit(True))
    carried = snapshot_on(_t(spark, root, "cell_snapshot"), feature_date, (
        "cell_id", "sim_coverage_radius_km", "sim_pop_reach", "sim_interference_delta", "coverage_gap_label",
        "roi_label_usd"))
    out = grid.select("cell_id", F.lit(feature_date).alias("feature_date"), "market_id", "resolution")
    for part in (dist, counts, dens, rf, biz, terrain, zoned, carried):
        out = out.join(part, "cell_id", "left")
    d = F.col("dist_nearest_tower_km")
    out = out.withColumns({
        "is_regulatory_constrained": F.coalesce(F.col("_z"), F.lit(False)),
        "has_coverage_hole": d.isNull() | (d > F.lit(2.0)),
        "created_at": F.current_timestamp()})
    return out.select(*SNAPSHOT_COLUMNS)


def feature_snapshot_job(spark: SparkSession, root: str, warehouse: str, feature_date) -> DataFrame:
    """Build and write one feature date of the snapshot (replacing that date); return it."""
    snap = build_snapshot(spark, root, feature_date)
    day = dt.date.fromisoformat(feature_date) if isinstance(feature_date, str) else feature_date
    replace_value(snap, f"{warehouse}/cell_snapshot", "feature_date", day, sort_within=("market_id", "cell_id"))
    return read_partition(spark, f"{warehouse}/cell_snapshot", "feature_date", day).select(*SNAPSHOT_COLUMNS)


def run_feature_snapshot_build(spark: SparkSession, root: str, feature_date=DEFAULTS.run_date) -> DataFrame:
    """The snapshot of the run date rebuilt from raw inputs and written by feature date."""
    return feature_snapshot_job(spark, root, warehouse_for(spark, root), feature_date)


# ---- reference SQL (DuckDB dialect; brute force over all pairs) -------------------------------

def great_circle_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (f"(2 * 6371e0 * asin(least(1e0, sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) "
            f"* cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)))))")


_POINT_MARKET_SQL = """point_market AS (
  SELECT p.*, (SELECT min(m.market_id) FROM markets m WHERE p.latitude BETWEEN m.min_lat AND m.max_lat
               AND p.longitude BETWEEN m.min_lon AND m.max_lon) AS market_id
  FROM geo_points p WHERE p.latitude IS NOT NULL AND p.longitude IS NOT NULL
)"""

MARKET_ASSIGN_SQL = f"WITH {_POINT_MARKET_SQL}\nSELECT point_id, market_id FROM point_market"

_CELL_ASSIGN_CTE = f"""{_POINT_MARKET_SQL},
point_cell AS (
  SELECT point_id, market_id, cell_id, distance_km FROM (
    SELECT p.point_id, p.market_id, g.cell_id, {great_circle_sql('p.latitude', 'p.longitude', 'g.center_lat', 'g.center_lon')} AS distance_km,
      row_number() OVER (PARTITION BY p.point_id ORDER BY {great_circle_sql('p.latitude', 'p.longitude', 'g.center_lat', 'g.center_lon')}, g.cell_id) AS rn
    FROM point_market p JOIN grid_cells g ON g.market_id = p.market_id) WHERE rn = 1
)"""

CELL_ASSIGN_SQL = f"WITH {_CELL_ASSIGN_CTE}\nSELECT * FROM point_cell"

_SITES_CTE = """,
inv_current AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sector_id ORDER BY export_date DESC, line_no DESC) AS rn
                 FROM inventory_curated) WHERE rn = 1
),
towers AS (SELECT DISTINCT tower_id, latitude AS s_lat, longitude AS s_lon FROM inv_current WHERE lower(trim(status)) = 'active'),
psites AS (
  SELECT CASE lower(trim(kind)) WHEN 'competitor_site' THEN 'competitor' ELSE lower(trim(kind)) END AS family,
    CAST(point_id AS VARCHAR) AS site_ref, latitude AS s_lat, longitude AS s_lon
  FROM geo_points WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    AND lower(trim(kind)) IN ('competitor_site', 'road', 'residential', 'fiber')
),
sites AS (SELECT 'tower' AS family, tower_id AS site_ref, s_lat, s_lon FROM towers UNION ALL SELECT * FROM psites)"""

NEAREST_SITE_DISTANCE_SQL = INVENTORY_VALIDATED_SQL + _SITES_CTE + f""",
d AS (SELECT g.cell_id, s.family, min({great_circle_sql('g.center_lat', 'g.center_lon', 's.s_lat', 's.s_lon')}) AS dist
      FROM grid_cells g CROSS JOIN sites s
      WHERE {great_circle_sql('g.center_lat', 'g.center_lon', 's.s_lat', 's.s_lon')} <= 50e0 GROUP BY g.cell_id, s.family)
SELECT g.cell_id,
  (SELECT dist FROM d WHERE d.cell_id = g.cell_id AND family = 'tower') AS dist_nearest_tower_km,
  (SELECT dist FROM d WHERE d.cell_id = g.cell_id AND family = 'competitor') AS dist_nearest_competitor_km,
  (SELECT dist FROM d WHERE d.cell_id = g.cell_id AND family = 'road') AS dist_nearest_road_km,
  (SELECT dist FROM d WHERE d.cell_id = g.cell_id AND family = 'residential') AS dist_nearest_residential_km,
  (SELECT dist FROM d WHERE d.cell_id = g.cell_id AND family = 'fiber') AS dist_nearest_fiber_km
FROM grid_cells g"""

RADIUS_SITE_COUNT_SQL = INVENTORY_VALIDATED_SQL + _SITES_CTE + f""",
comp AS (SELECT DISTINCT s_lat, s_lon FROM psites WHERE family = 'competitor')
SELECT g.cell_id,
  CAST((SELECT count(DISTINCT t.tower_id) FROM towers t
        WHERE {great_circle_sql('g.center_lat', 'g.center_lon', 't.s_lat', 't.s_lon')} <= 5e0) AS DOUBLE) AS tower_density_5km,
  CAST((SELECT count(*) FROM comp c
        WHERE {great_circle_sql('g.center_lat', 'g.center_lon', 'c.s_lat', 'c.s_lon')} <= 5e0) AS DOUBLE) AS competitor_density_5km
FROM grid_cells g"""

_CURRENT_ACCOUNTS_CTE = """current_accounts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY subscriber_id ORDER BY updated_at DESC,
                   monthly_revenue_usd DESC NULLS LAST) AS rn FROM subscriber_accounts) WHERE rn = 1
)"""

_AREA = "(5.16e0 / pow(7e0, g.resolution - 7))"

AREA_DENSITY_SQL = f"""WITH {_CELL_ASSIGN_CTE}, {_CURRENT_ACCOUNTS_CTE},
pa AS (SELECT pc.cell_id, sum(CASE WHEN lower(trim(p.kind)) = 'population' THEN coalesce(p.weight, 0e0) END) AS pop,
         count(*) FILTER (WHERE lower(trim(p.kind)) = 'building') AS bld
       FROM point_cell pc JOIN geo_points p USING (point_id) GROUP BY pc.cell_id),
sa AS (SELECT cell_id, count(*) AS subs FROM current_accounts WHERE NOT coalesce(churned, false) GROUP BY cell_id)
SELECT g.cell_id, coalesce(pa.pop, 0e0) / {_AREA} AS pop_density_per_km2,
  coalesce(sa.subs, 0) / {_AREA} AS subscriber_density_per_km2, coalesce(pa.bld, 0) / {_AREA} AS building_density_per_km2
FROM grid_cells g LEFT JOIN pa USING (cell_id) LEFT JOIN sa USING (cell_id)"""

BUSINESS_FEATURES_SQL = f"""WITH {_CURRENT_ACCOUNTS_CTE},
a AS (
  SELECT cell_id, sum(monthly_revenue_usd) AS rev, avg(monthly_revenue_usd) AS arpu,
    count(*) FILTER (WHERE churned) / nullif(count(churned), 0)::DOUBLE AS churn_rate,
    1000e0 * sum(complaints_90d) / nullif(count(complaints_90d), 0) AS complaint_rate_per_1k,
    count(*) FILTER (WHERE nps_score BETWEEN 9 AND 10) / nullif(count(*) FILTER (WHERE nps_score BETWEEN 0 AND 10), 0)::DOUBLE
      AS nps_promoter_pct,
    count(*) FILTER (WHERE nps_score BETWEEN 0 AND 6) / nullif(count(*) FILTER (WHERE nps_score BETWEEN 0 AND 10), 0)::DOUBLE
      AS nps_detractor_pct
  FROM current_accounts GROUP BY cell_id
)
SELECT a.cell_id, a.rev / {_AREA} AS revenue_per_km2, churn_rate, complaint_rate_per_1k, nps_promoter_pct, nps_detractor_pct,
  CAST(CASE WHEN arpu < 40 THEN 1 WHEN arpu < 70 THEN 2 WHEN arpu IS NOT NULL THEN 3 END AS BIGINT) AS arpu_tier
FROM a JOIN grid_cells g USING (cell_id)"""

TERRAIN_FEATURES_SQL = f"""WITH {_CELL_ASSIGN_CTE.replace('geo_points', 'terrain_samples').replace('point_id', 'sample_id')}
SELECT pc.cell_id, median(CASE WHEN t.elevation_m <> -9999e0 THEN t.elevation_m END) AS terrain_elevation_m,
  avg(t.slope_deg) AS terrain_slope_deg, avg(t.clutter_index) AS urban_clutter_index
FROM point_cell pc JOIN terrain_samples t USING (sample_id) GROUP BY pc.cell_id"""

CONSTRAINT_FLAGS_SQL = NEAREST_SITE_DISTANCE_SQL.replace("SELECT g.cell_id,\n  (SELECT dist FROM d WHERE d.cell_id = g.cell_id AND family = 'tower') AS dist_nearest_tower_km,", """SELECT g.cell_id,
  g.cell_id IN (SELECT cell_id FROM constraint_cells) AS is_regulatory_constrained,
  coalesce((SELECT dist FROM d WHERE d.cell_id = g.cell_id AND family = 'tower') > 2e0, true) AS has_coverage_hole,""").split(
    ",\n  (SELECT dist FROM d WHERE d.cell_id = g.cell_id AND family = 'competitor')")[0] + "\nFROM grid_cells g"


def coverage_hole_report(grid: DataFrame, tower_distance: DataFrame, current: DataFrame,
                         range_km: float = 2.0) -> DataFrame:
    """Cells with no active tower within ``range_km``, with distance and population reach, per market."""
    d = F.col("dist_nearest_tower_km")
    holes = (grid.select("cell_id", "market_id").join(tower_distance, "cell_id", "left")
             .where(d.isNull() | (d > F.lit(range_km))))
    return holes.join(current.select("cell_id", "sim_pop_reach", "pop_density_per_km2"), "cell_id", "left").select(
        "market_id", "cell_id", "dist_nearest_tower_km", "sim_pop_reach", "pop_density_per_km2")


def run_coverage_hole_report(spark: SparkSession, root: str, feature_date=DEFAULTS.run_date) -> DataFrame:
    """Coverage holes of every market with tower distance and the run date's population figures."""
    dist = tower_distance(_t(spark, root, "grid_cells"), _towers(spark, root))
    current = snapshot_on(_t(spark, root, "cell_snapshot"), feature_date,
                          ("cell_id", "sim_pop_reach", "pop_density_per_km2"))
    return coverage_hole_report(_t(spark, root, "grid_cells"), dist, current)
