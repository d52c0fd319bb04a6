"""Validation of raw input domains into curated rows and dead letters.

Each ``validate_*`` function adds an ``error`` column (NULL when the row is
good) using column expressions only, so a domain is checked in one pass and
split with two filters: ``curated = error IS NULL``, ``rejects = error IS NOT NULL``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellplan.functions.messages import missing_fields_error

INVENTORY_DOMAIN = "network_inventory"
COMMERCIAL_DOMAIN = "customer_commercial"
GEOSPATIAL_DOMAIN = "geospatial_external"

# Raw inventory export fields, in file order.
INVENTORY_FIELDS = ("tower_id", "sector_id", "latitude", "longitude", "antenna_height_m", "spectrum_band",
                    "transmit_power_dbm", "azimuth_deg", "tilt_deg", "market_id", "site_type", "status",
                    "commissioned_date")
INVENTORY_REQUIRED = ("tower_id", "sector_id", "latitude", "longitude")
# Spectrum bands accepted as-is after trimming (case-sensitive).
VALID_BANDS = ("700", "850", "1700", "1900", "2100", "2500", "3500", "mmWave")
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
BLANK = r"^\s*$"
INVENTORY_COLUMNS = ("tower_id", "sector_id", "latitude", "longitude", "antenna_height_m", "spectrum_band",
                     "transmit_power_dbm", "azimuth_deg", "tilt_deg", "market_id", "site_type", "status",
                     "commissioned_date", "ingested_at", "export_date")

COMMERCIAL_COLUMNS = ("subscriber_id", "cell_id", "market_id", "plan_code", "monthly_revenue_usd", "churned",
                      "complaints_90d", "nps_score", "updated_at")
COMMERCIAL_REQUIRED = ("subscriber_id", "cell_id", "market_id", "updated_at")

# Point layers accepted after trimming and lower-casing the kind.
POINT_KINDS = ("building", "population", "road", "residential", "competitor_site", "fiber")
GEO_COLUMNS = ("point_id", "kind", "latitude", "longitude", "weight", "source", "observed_date")


def blank(col: Column) -> Column:
    """NULL, empty or only white space."""
    return col.isNull() | col.rlike(BLANK)


def decimal_or_null(col: Column) -> Column:
    t = F.trim(col)
    return F.when(t.rlike(DECIMAL), t.cast("double"))


def export_date(file_col: Column) -> Column:
    """The yyyyMMdd date embedded in an export file name."""
    return F.to_date(F.regexp_extract(file_col, r"(\d{8})", 1), "yyyyMMdd")


def validate_inventory(lines: DataFrame) -> DataFrame:
    """Inventory lines with typed curated columns, ``error`` and the raw ``record`` as JSON text."""
    lat_t, lon_t = F.trim(F.col("latitude")), F.trim(F.col("longitude"))
    lat, lon = decimal_or_null(F.col("latitude")), decimal_or_null(F.col("longitude"))
    missing = missing_fields_error([(c, blank(F.col(c))) for c in INVENTORY_REQUIRED])
    out_of_range = F.concat_ws("; ",
                               F.when(~lat.between(-90.0, 90.0), F.concat(F.lit("latitude "), lat.cast("string"),
                                                                          F.lit(" out of range"))),
                               F.when(~lon.between(-180.0, 180.0), F.concat(F.lit("longitude "), lon.cast("string"),
                                                                            F.lit(" out of range"))))
    error = (F.when(missing.isNotNull(), missing)
             .when(~lat_t.rlike(DECIMAL) | ~lon_t.rlike(DECIMAL), F.lit("invalid lat/lon"))
             .when(out_of_range != F.lit(""), out_of_range))
    band = F.trim(F.col("spectrum_band"))
    return lines.select(
        "export_file", "line_no",
        F.trim("tower_id").alias("tower_id"), F.trim("sector_id").alias("sector_id"),
        lat.alias("latitude"), lon.alias("longitude"),
        decimal_or_null(F.col("antenna_height_m")).alias("antenna_height_m"),
        F.when(band.isin(*VALID_BANDS), band).alias("spectrum_band"),
        decimal_or_null(F.col("transmit_power_dbm")).alias("transmit_power_dbm"),
        decimal_or_null(F.col("azimuth_deg")).alias("azimuth_deg"),
        decimal_or_null(F.col("tilt_deg")).alias("tilt_deg"),
        F.trim("market_id").alias("market_id"), F.trim("site_type").alias("site_type"),
        F.trim("status").alias("status"),
        F.expr("try_to_date(trim(commissioned_date), 'yyyy-MM-dd')").alias("commissioned_date"),
        export_date(F.col("export_file")).alias("export_date"),
        F.to_json(F.struct(*[F.col(c) for c in INVENTORY_FIELDS]), {"ignoreNullFields": "false"}).alias("record"),
        error.alias("error"))


def curated(validated: DataFrame, columns: tuple[str, ...], ingested_at: Column | None = None) -> DataFrame:
    stamp = ingested_at if ingested_at is not None else F.current_timestamp()
    return validated.where(F.col("error").isNull()).withColumn("ingested_at", stamp).select(*columns)


def dead_letters(validated: DataFrame, domain: str, ingested_at: Column | None = None) -> DataFrame:
    stamp = ingested_at if ingested_at is not None else F.current_timestamp()
    return validated.where(F.col("error").isNotNull()).select(
        F.lit(domain).alias("domain"), "record", "error", stamp.alias("ingested_at"))


def current_inventory(validated: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """One row per sector: the latest export holding it, the highest line within that export."""
    good = validated.where(F.col("error").isNull())
    keep = [c for c in INVENTORY_COLUMNS if c not in ("ingested_at", "sector_id")]
    latest = good.groupBy("sector_id").agg(
        F.max_by(F.struct(*keep), F.struct("export_date", "line_no")).alias("_r"))
    stamp = ingested_at if ingested_at is not None else F.current_timestamp()
    return latest.select("sector_id", "_r.*").withColumn("ingested_at", stamp).select(*INVENTORY_COLUMNS)


def validate_commercial(accounts: DataFrame) -> DataFrame:
    flags = []
    for c in COMMERCIAL_REQUIRED:
        col = F.col(c)
        flags.append((c, blank(col) if dict(accounts.dtypes)[c] == "string" else col.isNull()))
    return accounts.select(*COMMERCIAL_COLUMNS, missing_fields_error(flags).alias("error"),
                           F.to_json(F.struct(*COMMERCIAL_COLUMNS), {"ignoreNullFields": "false"}).alias("record"))


def current_accounts(accounts: DataFrame) -> DataFrame:
    """One row per subscriber: the latest version; ties go to the larger revenue (NULL lowest)."""
    order = F.struct("updated_at", "monthly_revenue_usd", "cell_id", "market_id", "plan_code", "churned",
                     "complaints_90d", "nps_score")
    rest = [c for c in COMMERCIAL_COLUMNS if c != "subscriber_id"]
    latest = accounts.groupBy("subscriber_id").agg(F.max_by(F.struct(*rest), order).alias("_r"))
    return latest.select("subscriber_id", "_r.*")


def normalized_kind(col: Column) -> Column:
    return F.lower(F.trim(col))


def validate_points(points: DataFrame) -> DataFrame:
    kind = normalized_kind(F.col("kind"))
    lat, lon = F.col("latitude"), F.col("longitude")
    error = (F.when(lat.isNull() | lon.isNull(), F.lit("missing position"))
             .when(~lat.between(-90.0, 90.0) | ~lon.between(-180.0, 180.0), F.lit("position out of range"))
             .when(~kind.isin(*POINT_KINDS), F.lit("unknown kind")))
    return points.select("point_id", kind.alias("kind"), "latitude", "longitude", "weight", "source",
                         "observed_date", error.alias("error"),
                         F.to_json(F.struct(*GEO_COLUMNS), {"ignoreNullFields": "false"}).alias("record"))


def read_inventory_csv(spark, path: str) -> DataFrame:
    """Raw inventory export files (header-keyed CSV) as text lines in the layout of ``tower_export``.

    Every field is read as text, so validation decides what parses; one header per
    file. ``line_no`` counts data lines from 2 (the header is line 1) in read order.
    """
    from pyspark.sql import Window
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField(c, T.StringType()) for c in INVENTORY_FIELDS])
    raw = (spark.read.option("header", "true").option("mode", "PERMISSIVE").schema(schema).csv(path)
           .withColumn("export_file", F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1))
           .withColumn("_order", F.monotonically_increasing_id()))
    line = F.row_number().over(Window.partitionBy("export_file").orderBy("_order")) + F.lit(1)
    return raw.select("export_file", line.cast("long").alias("line_no"), *INVENTORY_FIELDS)


def split_by_error(validated: DataFrame, domain: str, columns: tuple[str, ...],
                   ingested_at: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Generic ingest step for any domain: (curated rows, dead letters) of a validated frame.

    ``validated`` carries an ``error`` column (NULL when good) and a ``record`` text column.
    """
    return curated(validated, columns, ingested_at), dead_letters(validated, domain, ingested_at)
