"""Network planning: what a new tower would add, what the network covers today, and which builds a budget should buy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellplan.functions.propagation import loss_at_one_km, loss_per_decade, path_loss_db, reach_km
from cellplan.operators import spatial as SP
from cellplan.operators.ranking import running_totals
from cellplan.plans.build_list import SCENARIO_CTES_SQL, viable_builds
from cellplan.plans.config import DEFAULTS
from cellplan.plans.features import active_towers, great_circle_sql, tower_distance
from cellplan.plans.ingest import INVENTORY_VALIDATED_SQL, inventory_current
from cellplan.session import checkpoint_dir
from cellplan.sources.ingest import normalized_kind
from cellplan.sources.tables import read_table

NEW_TOWER_MHZ, NEW_TOWER_HEIGHT_M, NEW_TOWER_POWER_DBM = 700.0, 30.0, 18.0
EDGE_DBM, NOISE_DBM = -110.0, -120.0
LEAST_KM = 0.1
REACHES_KM = (8.0, 16.0, 32.0)


def _cells_with_tier(grid: DataFrame, markets: DataFrame) -> DataFrame:
    return grid.join(markets.select("market_id", "density_tier"), "market_id", "left").select(
        "cell_id", "market_id", "density_tier", F.col("center_lat").alias("lat"), F.col("center_lon").alias("lon"))


def simulation_features(grid: DataFrame, markets: DataFrame, towers: DataFrame, points: DataFrame) -> DataFrame:
    """Per cell, a new tower at its centre: its reach, the people whom only it would reach, and added interference.

    ``sim_interference_delta`` is the rise in dB over the noise floor that the new tower causes at the site of the
    nearest active tower; 0 if there is none within 50 km.
    """
    new = F.lit(NEW_TOWER_MHZ), F.lit(NEW_TOWER_HEIGHT_M), F.col("density_tier")
    cells = _cells_with_tier(grid, markets).withColumn("sim_coverage_radius_km", reach_km(*new, NEW_TOWER_POWER_DBM - EDGE_DBM))
    radii = sorted(r[0] for r in cells.select("sim_coverage_radius_km").distinct().collect())  # one per density tier
    # People at one position count as one point.
    people = (points.where((normalized_kind(F.col("kind")) == "population") & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
              .groupBy(F.col("latitude").alias("lat"), F.col("longitude").alias("lon")).agg(F.sum("weight").alias("weight")))
    served = SP.nearest(people, towers.withColumnRenamed("tower_id", "site_ref"), ["lat", "lon"], [], "site_ref", max(radii, default=1.0))
    people = people.join(served.select("lat", "lon", "distance_km"), ["lat", "lon"], "left").select(
        F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"), F.coalesce("weight", F.lit(0.0)).alias("weight"),
        F.concat_ws(",", "lat", "lon").alias("place"), F.col("distance_km").alias("tower_km"))
    reached = None
    for radius in radii:
        alone = people.where(F.col("tower_km").isNull() | (F.col("tower_km") > radius)).drop("tower_km")
        part = SP.totals_within(cells.where(F.col("sim_coverage_radius_km") == radius), alone, "cell_id", "place", ["weight"], radius)
        part = part.groupBy("cell_id").agg(F.sum("weight").alias("people"))
        reached = part if reached is None else reached.unionByName(part)
    out = cells.join(tower_distance(grid, towers), "cell_id", "left")
    out = out.join(reached, "cell_id", "left") if reached is not None else out.withColumn("people", F.lit(0.0))
    heard = F.lit(NEW_TOWER_POWER_DBM) - path_loss_db(*new, F.greatest(F.col("dist_nearest_tower_km"), F.lit(LEAST_KM)))
    rise = F.lit(10.0) * F.log10(F.lit(1.0) + F.pow(F.lit(10.0), (heard - NOISE_DBM) / 10))
    return out.select("cell_id", "sim_coverage_radius_km", F.coalesce("people", F.lit(0.0)).alias("sim_pop_reach"),
                      F.when(F.col("dist_nearest_tower_km").isNull(), 0.0).otherwise(rise).alias("sim_interference_delta"))


def run_simulation_features(spark: SparkSession, root: str) -> DataFrame:
    """Simulate a new tower in every grid cell."""
    return simulation_features(read_table(spark, root, "grid_cells"), read_table(spark, root, "markets"),
                               active_towers(inventory_current(spark, root)), read_table(spark, root, "geo_points"))


def _strongest(cells: pa.Table, sectors: pa.Table) -> pa.Table:
    """Per cell with sectors within their ``reach_km``, the strongest one, its signal and the number of those that serve it."""
    found = {"cell_id": [], "sector_id": [], "dbm": [], "serving": []}
    if len(cells) and len(sectors):
        sectors = sectors.sort_by("sector_id")  # the smallest id comes first among equal signals
        lat, lon, s_lat, s_lon, at_one_km, slope, azimuth = (t[c].to_numpy() for t, c in (
            (cells, "lat"), (cells, "lon"), *((sectors, c) for c in ("s_lat", "s_lon", "at_one_km", "slope", "azimuth_deg"))))
        for some, near in SP.near_each_other(cells, sectors, sectors["reach_km"].to_numpy()):
            i, j = np.nonzero(near)
            if not len(i):
                continue
            p1, p2, turn = np.radians(s_lat[j]), np.radians(lat[some][i]), np.radians(lon[some][i] - s_lon[j])
            km = SP.great_circle(s_lat[j], s_lon[j], lat[some][i], lon[some][i])
            bearing = np.degrees(np.arctan2(np.sin(turn) * np.cos(p2), np.cos(p1) * np.sin(p2) - np.sin(p1) * np.cos(p2) * np.cos(turn)))
            off_axis = np.abs((bearing - azimuth[j] + 180) % 360 - 180)
            side_loss = np.nan_to_num(np.minimum(12 * (off_axis / 65) ** 2, 20))  # none without an azimuth
            dbm = at_one_km[j] - slope[j] * np.log10(np.maximum(km, LEAST_KM)) - side_loss
            starts = np.flatnonzero(np.diff(i, prepend=-1))
            most = np.maximum.reduceat(dbm, starts)
            equal = np.flatnonzero(dbm == np.repeat(most, np.diff(starts, append=len(i))))
            first = equal[np.flatnonzero(np.diff(i[equal], prepend=-1))]
            found["cell_id"] += cells["cell_id"].take(some.start + i[starts]).to_pylist()
            found["sector_id"] += sectors["sector_id"].take(j[first]).to_pylist()
            found["dbm"] += most.tolist()
            found["serving"] += np.add.reduceat((dbm >= EDGE_DBM).astype(int), starts).tolist()
    return pa.table(found, pa.schema([("cell_id", pa.string()), ("sector_id", pa.string()), ("dbm", pa.float64()), ("serving", pa.int64())]))


def coverage_prediction(grid: DataFrame, markets: DataFrame, inventory: DataFrame, max_km: float = 50.0) -> DataFrame:
    """Per cell, the sector with the strongest predicted signal, that signal, and how many sectors reach the cell.

    A sector serves no cell beyond the distance at which its path loss alone takes the signal below the edge. So cells
    meet the sectors within that distance first, and only cells that none of these serves meet all within ``max_km``.
    """
    checkpoint_dir(grid.sparkSession)
    mhz, height = F.expr("try_cast(spectrum_band AS DOUBLE)"), F.when(F.col("antenna_height_m") > 0, F.col("antenna_height_m")).otherwise(30.0)
    power = F.coalesce("transmit_power_dbm", F.lit(46.0)) - 28
    tiers = F.explode(F.array(F.lit("urban"), F.lit("suburban"), F.lit("rural")))
    sectors = inventory.where((F.lower(F.trim("status")) == "active") & (mhz > 0)).select(
        "sector_id", F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lon"), mhz.alias("mhz"), height.alias("height"),
        power.alias("power"), F.col("azimuth_deg").cast("double").alias("azimuth_deg"), tiers.alias("tier"))
    sectors = sectors.select("sector_id", "s_lat", "s_lon", "azimuth_deg", "tier", loss_per_decade(F.col("height")).alias("slope"),
                             (F.col("power") - loss_at_one_km(F.col("mhz"), F.col("height"), F.col("tier"))).alias("at_one_km"))
    farthest = F.pow(F.lit(10.0), (F.col("at_one_km") - EDGE_DBM) / F.col("slope")) * 1.001
    sectors = sectors.withColumn("reach_km", F.when(F.col("slope") > 0, F.least(farthest, F.lit(max_km))).otherwise(max_km))
    # Cubes come in a few sizes; each sector goes by the first that its reach fits into.
    sizes = [*(s for s in REACHES_KM if s < max_km), max_km]
    fits = F.coalesce(*[F.when(F.col("reach_km") <= s, F.lit(s)) for s in sizes])
    all_cells = _cells_with_tier(grid, markets)
    cells = all_cells.select("cell_id", "lat", "lon", F.when(F.col("density_tier").isin("suburban", "rural"), F.col("density_tier"))
                             .otherwise("urban").alias("tier")).distinct()

    def strongest(some_cells: DataFrame, some_sectors: DataFrame) -> DataFrame:
        return SP.summed_up(some_cells, some_sectors, F.col("size"), ["tier", "size"], _strongest,
                            "cell_id string, sector_id string, dbm double, serving long")

    reached = strongest(cells.withColumn("size", F.explode(F.array(*[F.lit(s) for s in sizes]))), sectors.withColumn("size", fits))
    reached = reached.where(F.col("serving") > 0).checkpoint(eager=True)
    rest = strongest(cells.join(reached.select("cell_id"), "cell_id", "left_anti").withColumn("size", F.lit(max_km)),
                     sectors.withColumns({"size": F.lit(max_km), "reach_km": F.lit(max_km)}))
    best = reached.unionByName(rest).groupBy("cell_id").agg(
        F.min(F.struct((-F.col("dbm")).alias("down"), "sector_id")).alias("best"), F.sum("serving").alias("serving"))
    return all_cells.select("cell_id", "market_id").join(best, "cell_id", "left").select(
        "cell_id", "market_id", F.col("best.sector_id").alias("best_sector_id"), (-F.col("best.down")).alias("predicted_rsrp_dbm"),
        F.coalesce("serving", F.lit(0)).cast("long").alias("serving_sectors"))


def run_coverage_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Predicted coverage of every grid cell from the current inventory."""
    return coverage_prediction(read_table(spark, root, "grid_cells"), read_table(spark, root, "markets"), inventory_current(spark, root))


def capital_plan(builds: DataFrame) -> DataFrame:
    """Order in which a growing budget should buy builds, so that no other choice for the same money earns more.

    A cell's worthwhile builds are the corners of the upper convex hull of its (CapEx, revenue uplift) points and (0, 0).
    Each corner is a step from the one before; steps of all cells are taken by falling uplift per dollar. Amounts are whole cents.
    """
    def cents(column: str):
        return F.round(F.col(column) * 100).cast("decimal(18,0)")

    options = (builds.where(F.col("predicted_annual_revenue_uplift_usd") > 0)
               .select("cell_id", "market_id", F.struct(cents("capex_usd").alias("capex"), cents("predicted_annual_revenue_uplift_usd").alias("uplift"),
                                                        F.col("intervention_type").cast("long").alias("type")).alias("build"))
               .groupBy("cell_id", "market_id").agg(F.array_sort(F.collect_set("build")).alias("builds")))  # one per build type
    start = F.struct(F.lit(0).cast("decimal(18,0)").alias("capex"), F.lit(0).cast("decimal(18,0)").alias("uplift"), F.lit(0).cast("long").alias("type"))
    points = F.concat(F.array(start), F.col("builds"))

    def corner(p):
        def beaten(a):  # by a build that costs no more and earns as much, the smaller type among equals
            same = (a["capex"] == p["capex"]) & (a["uplift"] == p["uplift"])
            return (a["capex"] <= p["capex"]) & (a["uplift"] >= p["uplift"]) & (~same | (a["type"] < p["type"]))

        def under_line(a):  # from a cheaper to a dearer build
            return (a["capex"] < p["capex"]) & F.exists(points, lambda b: (b["capex"] > p["capex"]) & (
                (p["uplift"] - a["uplift"]) * (b["capex"] - p["capex"]) <= (b["uplift"] - p["uplift"]) * (p["capex"] - a["capex"])))

        return ~F.exists(points, beaten) & ~F.exists(points, under_line)

    corners = options.select("cell_id", "market_id", F.filter("builds", corner).alias("to"))
    steps = corners.select("cell_id", "market_id", F.inline(F.arrays_zip("to", F.concat(F.array(start), F.col("to")).alias("from"))))
    steps = steps.where(F.col("to").isNotNull()).select(
        "cell_id", "market_id", F.col("to.type").alias("intervention_type"), F.col("from.type").alias("replaces_type"),
        (F.col("to.capex") - F.col("from.capex")).alias("capex"), (F.col("to.uplift") - F.col("from.uplift")).alias("uplift"))
    steps = steps.withColumn("marginal_roi", F.try_divide(F.col("uplift").cast("double"), F.col("capex").cast("double")))
    order = [F.col("marginal_roi").desc_nulls_first(), F.col("cell_id"), F.col("replaces_type"), F.col("intervention_type")]
    plan = running_totals(steps, order, {"all_capex": "capex", "all_uplift": "uplift"}, "step_order")

    def dollars(column: str, name: str):
        return (F.col(column).cast("double") / 100).alias(name)

    return plan.select("step_order", "cell_id", "market_id", "intervention_type", "replaces_type", dollars("capex", "step_capex_usd"),
                       dollars("uplift", "step_revenue_uplift_usd"), "marginal_roi", dollars("all_capex", "cumulative_capex_usd"),
                       dollars("all_uplift", "cumulative_revenue_uplift_usd"))


def run_capital_plan(spark: SparkSession, root: str, run_date=DEFAULTS.run_date) -> DataFrame:
    """Capital plan over the viable builds of the run date, all markets together."""
    return capital_plan(viable_builds(spark, root, run_date))


# ---- reference SQL (DuckDB dialect; brute force over all pairs) -------------------------------

def _loss_sql(mhz: str, height: str, km: str) -> str:
    return (f"(69.55e0 + 26.16e0 * log10({mhz}) - 13.82e0 * log10({height}) - ((1.1e0 * log10({mhz}) - 0.7e0) * 1.5e0 - (1.56e0 * log10({mhz}) - 0.8e0))"
            f" + (44.9e0 - 6.55e0 * log10({height})) * log10({km}) - CASE density_tier WHEN 'suburban' THEN 2 * pow(log10({mhz} / 28e0), 2) + 5.4e0"
            f" WHEN 'rural' THEN 4.78e0 * pow(log10({mhz}), 2) - 18.33e0 * log10({mhz}) + 40.94e0 ELSE 0e0 END)")


_CURRENT_SECTORS_SQL = INVENTORY_VALIDATED_SQL + """,
active AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sector_id ORDER BY export_date DESC, line_no DESC) AS rn
                 FROM inventory_curated) WHERE rn = 1 AND lower(trim(status)) = 'active'
)"""

COVERAGE_PREDICTION_SQL = _CURRENT_SECTORS_SQL + f""",
sectors AS (SELECT sector_id, latitude, longitude, azimuth_deg, try_cast(spectrum_band AS DOUBLE) AS mhz,
              CASE WHEN antenna_height_m > 0 THEN antenna_height_m ELSE 30e0 END AS h, coalesce(transmit_power_dbm, 46e0) - 28 AS power FROM active),
pairs AS (
  SELECT g.cell_id, m.density_tier, s.*, {great_circle_sql('g.center_lat', 'g.center_lon', 's.latitude', 's.longitude')} AS km,
    degrees(atan2(sin(radians(center_lon - longitude)) * cos(radians(center_lat)), cos(radians(latitude)) * sin(radians(center_lat))
      - sin(radians(latitude)) * cos(radians(center_lat)) * cos(radians(center_lon - longitude)))) AS bearing
  FROM grid_cells g JOIN markets m USING (market_id) CROSS JOIN sectors s WHERE s.mhz IS NOT NULL
),
signals AS (
  SELECT cell_id, sector_id, power - {_loss_sql('mhz', 'h', 'greatest(km, 0.1e0)')} - CASE WHEN azimuth_deg IS NULL THEN 0e0 ELSE
    least(12 * pow(degrees(acos(least(1e0, greatest(-1e0, cos(radians(bearing - azimuth_deg)))))) / 65e0, 2), 20e0) END AS dbm
  FROM pairs WHERE km <= 50e0
)
SELECT g.cell_id, g.market_id, first(sector_id ORDER BY dbm DESC, sector_id) AS best_sector_id, max(dbm) AS predicted_rsrp_dbm,
  count(*) FILTER (WHERE dbm >= -110e0) AS serving_sectors
FROM grid_cells g LEFT JOIN signals USING (cell_id) GROUP BY g.cell_id, g.market_id"""

SIMULATION_FEATURES_SQL = _CURRENT_SECTORS_SQL + f""",
cells AS (
  SELECT cell_id, center_lat, center_lon, density_tier,
    pow(10e0, (128e0 - {_loss_sql('700e0', '30e0', '1e0')}) / (44.9e0 - 6.55e0 * log10(30e0))) AS r
  FROM grid_cells JOIN markets USING (market_id)
),
people AS (
  SELECT point_id, latitude, longitude, weight,
    (SELECT min({great_circle_sql('p.latitude', 'p.longitude', 't.latitude', 't.longitude')}) FROM active t) AS tower_km
  FROM geo_points p WHERE lower(trim(kind)) = 'population' AND latitude IS NOT NULL AND longitude IS NOT NULL
),
near AS (SELECT cell_id, (SELECT min({great_circle_sql('c.center_lat', 'c.center_lon', 't.latitude', 't.longitude')}) FROM active t) AS km FROM cells c)
SELECT c.cell_id, c.r AS sim_coverage_radius_km,
  coalesce((SELECT sum(weight) FROM people p WHERE {great_circle_sql('c.center_lat', 'c.center_lon', 'p.latitude', 'p.longitude')} <= c.r
            AND coalesce(p.tower_km > c.r, true)), 0e0) AS sim_pop_reach,
  CASE WHEN n.km <= 50e0 THEN 10 * log10(1 + pow(10e0, (18e0 - {_loss_sql('700e0', '30e0', 'greatest(n.km, 0.1e0)')} + 120e0) / 10)) ELSE 0e0 END
    AS sim_interference_delta
FROM cells c JOIN near n USING (cell_id)"""

VIABLE_BUILDS_SQL = SCENARIO_CTES_SQL + """
SELECT cell_id, market_id, intervention_type, capex_usd, predicted_annual_revenue_uplift_usd FROM viable"""
