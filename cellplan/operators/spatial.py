"""Spatial joins without cross joins: market boxes, nearest sites and radius counts.

Positions are mapped to 3-D coordinates on a sphere of radius 6371 km and
bucketed into cubes of side ``c`` km. A site within chord distance ``c`` of a
point lies in one of the 27 cubes around the point's cube, and chord distance
never exceeds the great-circle distance, so a cube join finds every site
within ``c`` km exactly. Nearest-site search runs in rising levels of ``c``:
a point is settled once it has a site within the level's ``c``, and only
unsettled points go on to the next, larger level. The first level depends on
how densely the sites lie, so a point meets a few of them however many there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellplan.functions.geo import EARTH_RADIUS_KM, haversine_km
from cellplan.session import checkpoint_dir

NEIGHBOURS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]
SMALLEST_TILE = -10
#: Sites that a cube with sites holds on average, at most, at the first level of a nearest search.
FEW_SITES = 3
#: Rows that are sent to every task for a join. Spark would go by the size of files, which says little once rows are repeated.
MOST_SENT = 100_000
CUBE = ["_kx", "_ky", "_kz"]
#: Distances that a task holds at a time when it takes points and the sites around them together.
MOST_HELD = 2_000_000
#: Smaller cubes would take more time to hand out than to sum up.
LEAST_CUBE_KM = 8.0


def xyz(lat: Column, lon: Column) -> list[Column]:
    """Cartesian km coordinates of a position on the sphere."""
    p, l = F.radians(lat), F.radians(lon)
    r = F.lit(EARTH_RADIUS_KM)
    return [r * F.cos(p) * F.cos(l), r * F.cos(p) * F.sin(l), r * F.sin(p)]


def _with_xyz(df: DataFrame, lat: str, lon: str, prefix: str) -> DataFrame:
    x, y, z = xyz(F.col(lat), F.col(lon))
    return df.withColumns({f"{prefix}x": x, f"{prefix}y": y, f"{prefix}z": z})


def _cube(prefix: str, size: float | Column) -> list[Column]:
    return [F.floor(F.col(f"{prefix}{a}") / F.lit(size)).alias(f"_k{a}") for a in "xyz"]


def _neighbour_keys(df: DataFrame, prefix: str, size: float | Column) -> DataFrame:
    """One row per neighbouring cube (up to 27 per input row); cubes that the sphere's surface misses hold nothing and are left out."""
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
                        for dx, dy, dz in NEIGHBOURS])
    base = {a: F.floor(F.col(f"{prefix}{a}") / F.lit(size)) for a in "xyz"}
    lows = [F.col(f"_k{a}") * F.lit(size) for a in "xyz"]
    inner = sum(F.pow(F.greatest(low, -low - F.lit(size), F.lit(0.0)), 2) for low in lows)
    outer = sum(F.pow(F.greatest(-low, low + F.lit(size)), 2) for low in lows)
    return (df.withColumn("_o", F.explode(offsets))
              .withColumns({"_kx": base["x"] + F.col("_o.dx"), "_ky": base["y"] + F.col("_o.dy"),
                            "_kz": base["z"] + F.col("_o.dz")})
              .where((inner <= F.lit((EARTH_RADIUS_KM + 1e-6) ** 2)) & (outer >= F.lit((EARTH_RADIUS_KM - 1e-6) ** 2)))
              .drop("_o"))


def _for_join(df: DataFrame, rows: int | None) -> DataFrame:
    return df if rows is None else df.hint("broadcast" if rows <= MOST_SENT else "merge")


def _pairs(points: DataFrame, sites: DataFrame, size: float, group: list[str], explode_sites: bool,
           rows: int | None = None) -> DataFrame:
    """Candidate (point, site) pairs whose cubes of side ``size`` are neighbours.

    The side given neighbour keys is the smaller one; the other keeps its own cube key. ``rows`` is the most rows that
    these keys make, if it is known.
    """
    if explode_sites:
        p = points.select("*", *_cube("_p", size))
        s = _for_join(_neighbour_keys(sites, "_s", size), rows)
    else:
        p = _for_join(_neighbour_keys(points, "_p", size), rows)
        s = sites.select("*", *_cube("_s", size))
    return p.join(s, group + ["_kx", "_ky", "_kz"])


def within_radius(points: DataFrame, sites: DataFrame, radius_km: float, group: list[str] | None = None,
                  explode_sites: bool = True) -> DataFrame:
    """All (point, site) pairs within ``radius_km`` (great circle, inclusive).

    ``points`` carries ``lat``/``lon`` and its own columns; ``sites`` carries ``s_lat``/``s_lon`` and
    its own columns. Optional ``group`` columns present on both sides must match too. Sites
    (usually far fewer than grid cells) get the neighbour keys unless ``explode_sites`` is False.
    """
    group = list(group or [])
    p = _with_xyz(points, "lat", "lon", "_p")
    s = _with_xyz(sites, "s_lat", "s_lon", "_s")
    pairs = _pairs(p, s, radius_km, group, explode_sites)
    pairs = pairs.withColumn("distance_km", haversine_km(F.col("lat"), F.col("lon"), F.col("s_lat"), F.col("s_lon")))
    return pairs.where(F.col("distance_km") <= F.lit(radius_km)).drop(
        "_kx", "_ky", "_kz", "_px", "_py", "_pz", "_sx", "_sy", "_sz")


def summed_up(points: DataFrame, sites: DataFrame, size: float | Column, group: list[str],
              summary: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``summary`` of the points of each cube and the sites of that cube and its neighbours, which hold all within ``size`` km.

    Pairs are only made inside ``summary``, so none are sorted, spilled or sent. ``size`` may be a column of ``group``.
    """
    checkpoint_dir(points.sparkSession)
    keys = [*group, *CUBE]
    # Checkpoints spare the planner from tracing each cube number back through all that led to the positions.
    p = _with_xyz(points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()), "lat", "lon", "_p")
    p = p.select("*", *_cube("_p", size)).checkpoint(eager=True)
    s = _neighbour_keys(_with_xyz(sites, "s_lat", "s_lon", "_s").checkpoint(eager=True), "_s", size)
    # The cubes that hold points are as many as the area has room for, however many points there are.
    s = s.join(F.broadcast(p.select(*keys).distinct()), keys, "left_semi")
    return p.groupBy(*keys).cogroup(s.groupBy(*keys)).applyInArrow(summary, schema)


def great_circle(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray) -> np.ndarray:
    """The distance of :func:`haversine_km` for arrays."""
    p1, p2, turn = np.radians(lat1), np.radians(lat2), np.radians(lon2 - lon1)
    a = np.sin(np.radians(lat2 - lat1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(turn / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1.0, np.sqrt(a)))


def near_each_other(points: pa.Table, sites: pa.Table, radius_km: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """For some points at a time, which sites lie within the site's ``radius_km`` of each (great circle, inclusive)."""
    p, s = (np.column_stack([t[f"_{side}{a}"].to_numpy() for a in "xyz"]) for t, side in ((points, "p"), (sites, "s")))
    middle = p.mean(axis=0)  # small coordinates keep the squares exact
    p, s = p - middle, s - middle
    chord = 2 * EARTH_RADIUS_KM * np.sin(np.minimum(radius_km / (2 * EARTH_RADIUS_KM), np.pi / 2))
    at = [t[c].to_numpy() for t, c in ((points, "lat"), (points, "lon"), (sites, "s_lat"), (sites, "s_lon"))]
    step = max(1, MOST_HELD // len(s))
    for first in range(0, len(p), step):
        some = slice(first, first + step)
        beyond = (p[some] ** 2).sum(axis=1)[:, None] + (s ** 2).sum(axis=1) - 2 * p[some] @ s.T - chord ** 2
        near = beyond <= 0
        i, j = np.nonzero(np.abs(beyond) < 1e-8 * np.maximum(1.0, chord))
        near[i, j] = great_circle(at[0][some][i], at[1][some][i], at[2][j], at[3][j]) <= radius_km[j]
        yield some, near


def totals_within(points: DataFrame, sites: DataFrame, key: str, site_key: str, measures: list[str], radius_km: float) -> DataFrame:
    """(key, measures): per point, the sums over all sites within ``radius_km`` (great circle, inclusive), if there are any.

    A site at several positions has a row for each and counts once.
    """
    def totals(some_points: pa.Table, some_sites: pa.Table) -> pa.Table:
        sums = np.zeros((len(some_points), len(measures)))
        if len(some_points) and len(some_sites):
            some_sites = some_sites.sort_by(site_key)
            names = some_sites[site_key].combine_chunks().dictionary_encode().indices.to_numpy()
            starts = np.flatnonzero(np.diff(names, prepend=-1))
            values = np.column_stack([some_sites[m].to_numpy() for m in measures])[starts]
            for some, near in near_each_other(some_points, some_sites, np.full(len(some_sites), radius_km)):
                sums[some] = (near if len(starts) == len(names) else np.logical_or.reduceat(near, starts, axis=1)) @ values
        return pa.table({key: some_points[key], **{m: sums[:, i] for i, m in enumerate(measures)}})

    typed = f"{key} {points.schema[key].dataType.simpleString()}, " + ", ".join(f"{m} double" for m in measures)
    return summed_up(points.select(key, "lat", "lon"), sites.select(site_key, "s_lat", "s_lon", *measures), max(radius_km, LEAST_CUBE_KM), [], totals, typed)


def _first_size(sites: DataFrame, n_sites: int, group: list[str], largest: float) -> float:
    """The largest cube, halving from ``largest``, at which cubes with sites hold few of them."""
    sizes = [largest / 2 ** k for k in range(12)]
    cubes = sites.agg(*[F.approx_count_distinct(F.xxhash64(*group, *_cube("_s", size))) for size in sizes]).first()
    return next((size for size, n in zip(sizes, cubes) if n_sites <= FEW_SITES * n), sizes[-1])


def nearest(points: DataFrame, sites: DataFrame, key: list[str], group: list[str], site_ref: str,
            max_km: float | None, levels: tuple[float, ...] = (4.0, 16.0, 64.0, 256.0)) -> DataFrame:
    """Nearest site per (key, group), ties by the smallest ``site_ref``.

    Returns key + group + ``site_ref`` + ``distance_km``; pairs with no site within
    ``max_km`` (or at all, when ``max_km`` is None) are absent. Where sites lie densely,
    smaller levels come before the given ones. Each level's settled points are checkpointed
    once, which cuts the lineage the next level builds on; each level gives neighbour keys
    to whichever side has fewer rows.
    """
    checkpoint_dir(points.sparkSession)
    # Sites sharing a position can only win with their smallest id (ties go to the smallest),
    # so repeated positions collapse before the join instead of piling into one cube.
    unique_sites = sites.groupBy(*group, "s_lat", "s_lon").agg(F.min(site_ref).alias(site_ref))
    s_all = _with_xyz(unique_sites, "s_lat", "s_lon", "_s").checkpoint(eager=True)
    n_sites = s_all.count()
    todo = _with_xyz(points.select(*key, *group, "lat", "lon"), "lat", "lon", "_p").checkpoint(eager=True)
    n_todo = todo.count()
    sizes = [_first_size(s_all, n_sites, group, levels[0])]
    while sizes[-1] * 4 < levels[0]:
        sizes.append(sizes[-1] * 4)
    sizes = [c for c in [*sizes, *(c for c in levels if c > sizes[-1])] if max_km is None or c < max_km]
    sizes.append(max_km if max_km is not None else 2 * EARTH_RADIUS_KM)
    settled = []
    for i, size in enumerate(sizes):
        last = i == len(sizes) - 1
        pairs = _pairs(todo, s_all, size, group, explode_sites=n_sites <= n_todo, rows=27 * min(n_sites, n_todo))
        distance = haversine_km(F.col("lat"), F.col("lon"), F.col("s_lat"), F.col("s_lon"))
        if not last:
            chord = sum(F.pow(F.col(f"_p{a}") - F.col(f"_s{a}"), 2) for a in "xyz")
            pairs = pairs.where(chord <= F.lit(size * size))
        elif max_km is not None:
            pairs = pairs.where(distance <= F.lit(max_km))
        best = (pairs.select(*key, *group, F.struct(distance.alias("distance_km"), F.col(site_ref)).alias("_b"))
                .groupBy(*key, *group).agg(F.min("_b").alias("_b"))
                .select(*key, *group, F.col(f"_b.{site_ref}").alias(site_ref), F.col("_b.distance_km").alias("distance_km")))
        if last:
            settled.append(best)
            break
        done = best.checkpoint(eager=True)
        settled.append(done)
        todo = todo.join(_for_join(done.select(*key, *group), n_todo), key + group, "left_anti").checkpoint(eager=True)
        n_todo = todo.count()
        if n_todo == 0:
            break
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out


def market_tiles(markets: DataFrame) -> DataFrame:
    """(level, tile_y, tile_x, boxes): market boxes by the square tiles of 2^level degrees that they touch.

    A box goes to the level at which a tile is as wide as the box, so it touches four tiles at most, or nine on an edge.
    """
    extent = F.greatest(F.col("max_lat") - F.col("min_lat"), F.col("max_lon") - F.col("min_lon"))
    box = markets.where((F.col("min_lat") <= F.col("max_lat")) & (F.col("min_lon") <= F.col("max_lon"))).withColumn(
        "level", F.greatest(F.lit(SMALLEST_TILE), F.ceil(F.log2(F.greatest(extent, F.lit(2.0 ** SMALLEST_TILE)))).cast("int")))

    def tiles(axis: str) -> Column:
        return F.explode(F.sequence(*[F.floor(F.col(f"{end}_{axis}") / F.pow(F.lit(2.0), F.col("level"))) for end in ("min", "max")]))

    return (box.withColumn("tile_y", tiles("lat")).withColumn("tile_x", tiles("lon")).groupBy("level", "tile_y", "tile_x")
            .agg(F.collect_set(F.struct("market_id", "min_lat", "max_lat", "min_lon", "max_lon")).alias("boxes")))


def with_market(points: DataFrame, markets: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Add market_id: the smallest id whose box holds the position (bounds inclusive), NULL if none.

    A point looks up one tile per box size in use, however many markets there are, and stays one row.
    """
    tiles = market_tiles(markets)
    levels = sorted(r[0] for r in tiles.select("level").distinct().collect())
    y, x, found = F.col(lat), F.col(lon), [F.lit(None).cast("string")] * 2
    for level in levels:
        at = tiles.where(F.col("level") == level).select(F.col("tile_y").alias("_ty"), F.col("tile_x").alias("_tx"),
                                                        F.col("boxes").alias(f"_boxes{level}"))
        keyed = points.withColumns({"_ty": F.floor(y / F.lit(2.0 ** level)), "_tx": F.floor(x / F.lit(2.0 ** level))})
        points = keyed.join(at, ["_ty", "_tx"], "left").drop("_ty", "_tx")
        holding = F.filter(f"_boxes{level}", lambda b: y.between(b["min_lat"], b["max_lat"]) & x.between(b["min_lon"], b["max_lon"]))
        found.append(F.array_min(F.transform(holding, lambda b: b["market_id"])))
    return points.withColumn("market_id", F.least(*found)).drop(*[f"_boxes{level}" for level in levels])


def assign_cells(points: DataFrame, grid: DataFrame, markets: DataFrame, key: str = "point_id") -> DataFrame:
    """(key, market_id, cell_id, distance_km): nearest grid centre within the point's box market."""
    placed = (points.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
              .select(key, F.col("latitude").alias("lat"), F.col("longitude").alias("lon")))
    tagged = with_market(placed, markets, "lat", "lon").where(F.col("market_id").isNotNull())
    cells = grid.select("market_id", "cell_id", F.col("center_lat").alias("s_lat"), F.col("center_lon").alias("s_lon"))
    return nearest(tagged, cells, [key], ["market_id"], "cell_id", None).select(key, "market_id", "cell_id", "distance_km")
