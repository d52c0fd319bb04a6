"""Grid generation and model-validation analyses: market grid, point-in-time labels,
spatial autocorrelation, train/serve parity and the build backtest."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellplan.functions import hexgrid as H
from cellplan.functions.geo import cell_area_km2
from cellplan.functions.numeric import with_one_row
from cellplan.operators import folds as FO
from cellplan.operators import spatial as SP
from cellplan.operators.ranking import rank_desc
from cellplan.operators.scenario import scenario_features
from cellplan.operators.snapshot import current_rows, scenario_candidates
from cellplan.plans.build_list import viable_builds
from cellplan.plans.config import DEFAULTS, warehouse_for
from cellplan.plans.ingest import inventory_current
from cellplan.plans.sample_store import stored_value_counts
from cellplan.plans.training import labeled_training_set, training_set_export_job
from cellplan.registry import FEATURE_NAMES
from cellplan.sources.tables import read_table


def _d(v):
    return dt.date.fromisoformat(v) if isinstance(v, str) else v


def market_grid(markets: DataFrame, block_levels: int = 2) -> DataFrame:
    """Hex cells whose centre lies in each market box, at the market's resolution.

    Rows of hexagons are generated first and spread over tasks before the
    cells of each row are generated, so a large market is not built in one task.
    """
    out = []
    for res in sorted(r[0] for r in markets.select("resolution").distinct().collect()):
        size = H.hex_size_km(res)
        m = markets.where(F.col("resolution") == res)
        _, y0 = H.project(F.col("min_lat"), F.col("min_lon"))
        _, y1 = H.project(F.col("max_lat"), F.col("min_lon"))
        rows = m.select("market_id", "resolution", "min_lat", "max_lat", "min_lon", "max_lon",
                        F.explode(F.sequence(F.floor(y0 / F.lit(1.5 * size)) - 1,
                                             F.ceil(y1 / F.lit(1.5 * size)) + 1)).alias("r"))
        rows = rows.repartition("market_id", "r")
        x0, _ = H.project(F.col("min_lat"), F.col("min_lon"))
        x1, _ = H.project(F.col("min_lat"), F.col("max_lon"))
        w = F.lit(size * math.sqrt(3))
        cells = rows.select("*", F.explode(F.sequence(F.floor(x0 / w - F.col("r") / 2) - 1,
                                                      F.ceil(x1 / w - F.col("r") / 2) + 1)).alias("q"))
        cx, cy = H.centre_xy(F.col("q"), F.col("r"), size)
        lat, lon = H.unproject(cx, cy)
        cells = cells.select("market_id", "resolution", "q", "r", lat.alias("center_lat"), lon.alias("center_lon"),
                             "min_lat", "max_lat", "min_lon", "max_lon")
        cells = cells.where(F.col("center_lat").between(F.col("min_lat"), F.col("max_lat"))
                            & F.col("center_lon").between(F.col("min_lon"), F.col("max_lon")))
        out.append(cells.select(
            "market_id", H.cell_id(F.col("resolution"), F.col("q"), F.col("r")).alias("cell_id"),
            F.col("resolution").cast("long").alias("resolution"), "center_lat", "center_lon",
            H.hex_cell(F.col("center_lat"), F.col("center_lon"), max(res - block_levels, 0)).alias("block_id")))
    result = out[0]
    for part in out[1:]:
        result = result.unionByName(part)
    return result


def link_to_grid(generated: DataFrame, grid: DataFrame) -> DataFrame:
    """Each generated hexagon with the nearest cell of a given grid in the same market and its distance.

    A large distance marks a part of the market box that the given grid does not cover.
    """
    cells = generated.select("cell_id", "market_id", F.col("center_lat").alias("lat"), F.col("center_lon").alias("lon"))
    ref = grid.select("market_id", F.col("cell_id").alias("reference_cell_id"),
                      F.col("center_lat").alias("s_lat"), F.col("center_lon").alias("s_lon"))
    best = SP.nearest(cells, ref, ["cell_id"], ["market_id"], "reference_cell_id", None)
    return (generated.join(best.select("cell_id", "reference_cell_id",
                                       F.col("distance_km").alias("reference_distance_km")), "cell_id", "left"))


def run_market_grid(spark: SparkSession, root: str) -> DataFrame:
    """Native hex grid covering every market box, linked to the nearest cell of the given grid."""
    return link_to_grid(market_grid(read_table(spark, root, "markets")), read_table(spark, root, "grid_cells"))


def point_in_time_labels(snapshot: DataFrame, counts: DataFrame, horizon_days: int = 180,
                         lookback_days: int = 90) -> DataFrame:
    """Per current snapshot row: the first gap label observed in [T, T + horizon) and RF input counts.

    ``inputs_in_lookback`` counts valid samples of the cell in [T - lookback, T);
    ``leaked_inputs`` counts the cell's samples outside that window, which a
    feature built for T must not use. ``counts`` holds (cell_id, event_date, n).
    Snapshot dates and sample days of a cell form one timeline, read by range frames
    in a single pass, so dates are never paired with days.
    """
    cur = current_rows(snapshot.select("cell_id", "feature_date", "created_at", "market_id", "coverage_gap_label"))
    label = F.when(F.col("coverage_gap_label").isNotNull(), F.struct("coverage_gap_label", F.col("feature_date").alias("seen")))
    dates = cur.select("cell_id", F.unix_date("feature_date").alias("day"), "feature_date", "market_id", label.alias("label"))
    days = counts.groupBy("cell_id", F.unix_date("event_date").alias("day")).agg(F.sum("n").alias("n"))
    cell = Window.partitionBy("cell_id")
    line = cell.orderBy("day")
    out = dates.unionByName(days, allowMissingColumns=True).withColumns({
        "first": F.first("label", ignorenulls=True).over(line.rangeBetween(0, horizon_days - 1)),
        "inside": F.coalesce(F.sum("n").over(line.rangeBetween(-lookback_days, -1)), F.lit(0)),
        "all": F.coalesce(F.sum("n").over(cell), F.lit(0))})
    return out.where(F.col("feature_date").isNotNull()).select(
        "cell_id", "feature_date", "market_id", F.col("first.coverage_gap_label"), F.col("first.seen").alias("label_observed_date"),
        F.col("inside").alias("inputs_in_lookback"), (F.col("all") - F.col("inside")).alias("leaked_inputs"))


def run_point_in_time_labels(spark: SparkSession, root: str) -> DataFrame:
    """Point-in-time labels and leak counts for every current snapshot row."""
    # Every sample counts once under this measure.
    counts = stored_value_counts(spark, root).where("measure = 'call_attempts'")
    return point_in_time_labels(read_table(spark, root, "cell_snapshot"), counts)


def morans_i(values: DataFrame, grid: DataFrame, neighbour_factor: float = 1.2) -> DataFrame:
    """Moran's I of ``value`` over adjacent cells, overall and for pairs in different folds.

    ``values``: (cell_id, value, fold). Cells are adjacent when their centres are
    within ``neighbour_factor`` hexagon spacings (ids are opaque, so adjacency is
    geometric); the pair search is the exact cube-bucketed radius join.
    """
    cells = values.join(grid.select("cell_id", "center_lat", "center_lon", "resolution"), "cell_id")
    stats = cells.agg(F.avg("value").alias("mean"), F.count(F.lit(1)).alias("n"))
    centred = with_one_row(cells, stats).withColumn("z", F.col("value") - F.col("mean"))
    res_min = min(r[0] for r in grid.select("resolution").distinct().collect())
    radius = neighbour_factor * math.sqrt(3) * H.hex_size_km(res_min)
    spacing = F.sqrt(F.lit(2.0) * cell_area_km2(F.col("resolution")) / F.lit(3 * math.sqrt(3))) * F.lit(math.sqrt(3))
    left = centred.select("cell_id", F.col("center_lat").alias("lat"), F.col("center_lon").alias("lon"), "z", "fold",
                          "resolution", spacing.alias("_sp"))
    right = centred.select(F.col("cell_id").alias("n_cell"), F.col("center_lat").alias("s_lat"),
                           F.col("center_lon").alias("s_lon"), F.col("z").alias("n_z"), F.col("fold").alias("n_fold"))
    pairs = SP.within_radius(left, right, radius)
    pairs = pairs.where((F.col("cell_id") != F.col("n_cell"))
                        & (F.col("distance_km") <= F.lit(neighbour_factor) * F.col("_sp")))
    cross = ~F.col("fold").eqNullSafe(F.col("n_fold"))  # cells without a fold share none to cross
    sums = pairs.agg(F.count(F.lit(1)).alias("w_all"), F.sum(F.col("z") * F.col("n_z")).alias("zz_all"),
                     F.count_if(cross).alias("w_cross"),
                     F.sum(F.when(cross, F.col("z") * F.col("n_z"))).alias("zz_cross"))
    denom = centred.agg(F.sum(F.col("z") * F.col("z")).alias("m2"), F.count(F.lit(1)).alias("n"))
    j = with_one_row(sums, denom)

    def moran(w, zz):
        return F.try_divide(F.col("n") * F.col(zz), F.col(w) * F.col("m2"))

    return j.select(F.inline(F.array(
        F.struct(F.lit("overall").alias("scope"), F.col("n").cast("long").alias("n_cells"),
                 F.col("w_all").cast("long").alias("n_pairs"), moran("w_all", "zz_all").alias("morans_i")),
        F.struct(F.lit("cross_fold").alias("scope"), F.col("n").cast("long").alias("n_cells"),
                 F.col("w_cross").cast("long").alias("n_pairs"), moran("w_cross", "zz_cross").alias("morans_i")))))


def run_morans_i(spark: SparkSession, root: str, feature_date=DEFAULTS.training_date, k: int = DEFAULTS.n_folds) -> DataFrame:
    """Spatial autocorrelation of the gap label on the training date, overall and across folds."""
    grid = read_table(spark, root, "grid_cells")
    rows = labeled_training_set(read_table(spark, root, "cell_snapshot"), grid, feature_date)
    folds = FO.block_folds(rows, k)
    values = FO.rows_with_fold(rows, folds).select("cell_id", F.col("coverage_gap_label").cast("double").alias("value"),
                                                   "fold")
    return morans_i(values, grid)


def train_serve_parity(train: DataFrame, serve: DataFrame, features=FEATURE_NAMES) -> DataFrame:
    """Cells present on both sides whose features differ (NULL-safe), with the differing names."""
    a = train.select("cell_id", *[F.col(f).alias(f"t_{f}") for f in features])
    b = serve.select("cell_id", *[F.col(f).alias(f"s_{f}") for f in features])
    diffs = F.array_compact(F.array(*[F.when(~F.col(f"t_{f}").eqNullSafe(F.col(f"s_{f}")), F.lit(f))
                                      for f in features]))
    return (a.join(b, "cell_id").select("cell_id", diffs.alias("differing_features"))
            .where(F.size("differing_features") > 0)
            .withColumn("n_differing", F.size("differing_features").cast("long")))


def run_train_serve_parity(spark: SparkSession, root: str, feature_date=DEFAULTS.training_date) -> DataFrame:
    """Compare the stored training extract of a date with that date's scoring input; write the extract if there is none."""
    snapshot = read_table(spark, root, "cell_snapshot")
    try:
        train = spark.read.parquet(f"{warehouse_for(spark, root)}/training_set/feature_date={_d(feature_date)}")
    except AnalysisException:
        rows = labeled_training_set(snapshot, read_table(spark, root, "grid_cells"), feature_date)
        train = training_set_export_job(rows, warehouse_for(spark, root), _d(feature_date))
    serve = scenario_features(scenario_candidates(snapshot, feature_date)).where(F.col("intervention_type") == 0)
    return train_serve_parity(train, serve).withColumn("feature_date", F.lit(_d(feature_date)))


def backtest_builds(new_sites: DataFrame, earlier_ranked: DataFrame, top_n: int = 100) -> DataFrame:
    """Per market: new sites, how many sit in a ranked cell, hits within top_n and the hit rate.

    ``new_sites``: (tower_id, cell_id, market_id); ``earlier_ranked``: a ranked list.
    """
    best = earlier_ranked.groupBy("cell_id").agg(F.min("roi_rank_in_market").alias("best_rank"))
    per_site = new_sites.join(best, "cell_id", "left")
    return per_site.groupBy("market_id").agg(
        F.count(F.lit(1)).alias("new_sites"), F.count("best_rank").alias("ranked_sites"),
        F.count_if(F.col("best_rank") <= top_n).alias("hits_top_n"),
        F.min("best_rank").alias("best_rank"), F.expr("percentile(best_rank, 0.5)").alias("median_rank")
    ).withColumn("hit_rate", F.try_divide(F.col("hits_top_n").cast("double"), F.col("new_sites")))


def run_backtest_builds(spark: SparkSession, root: str, as_of=DEFAULTS.run_date,
                        list_date=DEFAULTS.baseline_date, top_n: int = 100) -> DataFrame:
    """Hit rate of towers commissioned in the 12 months before as_of against the earlier ranked list."""
    as_of = _d(as_of)
    inv = inventory_current(spark, root)
    recent = (inv.where((F.col("commissioned_date") > F.add_months(F.lit(as_of), -12))
                        & (F.col("commissioned_date") <= F.lit(as_of)))
              .select("tower_id", "latitude", "longitude").distinct())
    sites = SP.assign_cells(recent, read_table(spark, root, "grid_cells"), read_table(spark, root, "markets"), key="tower_id")
    viable = viable_builds(spark, root, list_date)
    ranked = rank_desc(viable, "roi_ratio", ("market_id",), "roi_rank_in_market")
    return backtest_builds(sites.select("tower_id", "cell_id", "market_id"), ranked, top_n)
