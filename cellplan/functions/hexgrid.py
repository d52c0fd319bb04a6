"""Native hexagonal grid: equal-area projection plus axial hex binning.

Positions are projected with a cylindrical equal-area projection around a
standard parallel (x = R * lon * cos(p0), y = R * sin(lat) / cos(p0)) and
binned to pointy-top hexagons whose area is 5.16 km2 at resolution 7,
divided by 7 per finer level. Ids encode (resolution, q, r) as 15 hex
characters. These ids are this grid's own; operators treat cell ids as opaque.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellplan.functions.geo import EARTH_RADIUS_KM

STANDARD_PARALLEL_DEG = 37.5
AXIS_OFFSET = 1 << 27


def hex_size_km(resolution: int) -> float:
    """Centre-to-vertex size of a hexagon of the resolution's area."""
    area = 5.16 / 7 ** (resolution - 7)
    return math.sqrt(2 * area / (3 * math.sqrt(3)))


def project(lat: Column, lon: Column, p0: float = STANDARD_PARALLEL_DEG) -> tuple[Column, Column]:
    c = math.cos(math.radians(p0))
    return (F.lit(EARTH_RADIUS_KM * c) * F.radians(lon), F.lit(EARTH_RADIUS_KM / c) * F.sin(F.radians(lat)))


def unproject(x: Column, y: Column, p0: float = STANDARD_PARALLEL_DEG) -> tuple[Column, Column]:
    c = math.cos(math.radians(p0))
    lat = F.degrees(F.asin(y * F.lit(c / EARTH_RADIUS_KM)))
    lon = F.degrees(x / F.lit(EARTH_RADIUS_KM * c))
    return lat, lon


def centre_xy(q: Column, r: Column, size: float) -> tuple[Column, Column]:
    return (F.lit(size * math.sqrt(3)) * (q + r / F.lit(2.0)), F.lit(size * 1.5) * r)


def axial_of(x: Column, y: Column, size: float) -> tuple[Column, Column]:
    """Axial (q, r) of the hexagon holding a projected point (cube rounding)."""
    qf = (F.lit(math.sqrt(3) / 3) * x - y / F.lit(3.0)) / F.lit(size)
    rf = (F.lit(2.0 / 3.0) * y) / F.lit(size)
    sf = -qf - rf
    q, r, s = F.round(qf), F.round(rf), F.round(sf)
    dq, dr, ds = F.abs(q - qf), F.abs(r - rf), F.abs(s - sf)
    q2 = F.when((dq > dr) & (dq > ds), -r - s).otherwise(q)
    r2 = F.when(~((dq > dr) & (dq > ds)) & (dr > ds), -q - s).otherwise(r)
    return q2.cast("long"), r2.cast("long")


def cell_id(resolution: Column, q: Column, r: Column) -> Column:
    def part(v: Column) -> Column:
        return F.lpad(F.lower(F.hex(v + F.lit(AXIS_OFFSET))), 7, "0")
    return F.concat(F.lower(F.hex(resolution)), part(q), part(r))


def hex_cell(lat: Column, lon: Column, resolution: int) -> Column:
    """Id of the resolution's hexagon holding each position."""
    x, y = project(lat, lon)
    q, r = axial_of(x, y, hex_size_km(resolution))
    return cell_id(F.lit(resolution), q, r)
