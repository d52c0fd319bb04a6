"""Batch ingest jobs: inventory exports, subscriber change feed and external point layers.

Each job validates its domain in one pass, appends curated rows and dead
letters as one load (a load sent again replaces itself) and returns the
curated rows. The load time is captured once per job so written and
returned rows carry the same ``ingested_at``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellplan.operators import quality as Q
from cellplan.plans.config import DEFAULTS, warehouse_for
from cellplan.plans.sample_store import messages, stored_value_counts
from cellplan.sources import ingest as I
from cellplan.sources import telemetry as T
from cellplan.sources.sinks import append_load, load_id, upsert, write_dead_letters
from cellplan.sources.tables import read_table


def load_time() -> Column:
    """The job's load timestamp as a literal, fixed for every row it writes."""
    return F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp")


def _lines(spark, root):
    return read_table(spark, root, "tower_export")


def domain_ingest(validated: DataFrame, domain: str, columns: tuple[str, ...], warehouse: str, table: str) -> DataFrame:
    """Append one load of a domain: curated rows to its table, rejected ones to the dead letters."""
    load = load_id(validated)
    good, rejects = I.split_by_error(validated, domain, columns, load_time())
    append_load(good, f"{warehouse}/{table}", load)
    write_dead_letters(rejects, warehouse, domain, load)
    return good


def inventory_ingest_job(lines: DataFrame, warehouse: str) -> DataFrame:
    """Validate every export line; append curated rows and dead letters."""
    return domain_ingest(I.validate_inventory(lines), I.INVENTORY_DOMAIN, I.INVENTORY_COLUMNS, warehouse, "network_inventory")


def run_inventory_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Curated inventory rows of both exports (written to the network_inventory table)."""
    return inventory_ingest_job(_lines(spark, root), warehouse_for(spark, root))


def run_inventory_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Dead letters of inventory lines failing required-field or coordinate checks."""
    return I.dead_letters(I.validate_inventory(_lines(spark, root)), I.INVENTORY_DOMAIN)


def inventory_current(spark: SparkSession, root: str) -> DataFrame:
    return I.current_inventory(I.validate_inventory(_lines(spark, root)))


def run_inventory_current(spark: SparkSession, root: str) -> DataFrame:
    """Merge the exports into the current inventory table: one row per sector, the latest export winning."""
    return merge_inventory(_lines(spark, root), warehouse_for(spark, root))


def merge_inventory(lines: DataFrame, warehouse: str) -> DataFrame:
    """Upsert export lines into the current inventory; sectors that the lines lack keep their row."""
    rows = I.current_inventory(I.validate_inventory(lines), load_time())
    rest = [c for c in I.INVENTORY_COLUMNS if c != "sector_id"]

    def latest(both: DataFrame) -> DataFrame:
        newest = both.groupBy("sector_id").agg(F.max_by(F.struct(*rest), F.struct("export_date", "ingested_at")).alias("_r"))
        return newest.select("sector_id", "_r.*").select(*I.INVENTORY_COLUMNS)

    return upsert(rows, f"{warehouse}/inventory_current", latest)


def _accounts(spark, root):
    return read_table(spark, root, "subscriber_accounts")


def run_commercial_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Curated subscriber change-feed rows with a load stamp; incomplete rows dead-lettered."""
    return domain_ingest(I.validate_commercial(_accounts(spark, root)), I.COMMERCIAL_DOMAIN,
                         (*I.COMMERCIAL_COLUMNS, "ingested_at"), warehouse_for(spark, root), "customer_commercial")


def run_subscriber_current(spark: SparkSession, root: str) -> DataFrame:
    """Merge the change feed into the current subscriber table: the latest version of every account."""
    return upsert(_accounts(spark, root).select(*I.COMMERCIAL_COLUMNS), f"{warehouse_for(spark, root)}/subscriber_current", I.current_accounts)


def _points(spark, root):
    return read_table(spark, root, "geo_points")


def run_geospatial_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Curated external points with normalised kinds; unusable points dead-lettered."""
    return domain_ingest(I.validate_points(_points(spark, root)), I.GEOSPATIAL_DOMAIN, (*I.GEO_COLUMNS, "ingested_at"),
                         warehouse_for(spark, root), "geospatial_external")


def reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    """(domain, source_rows, curated_rows, rejected_rows): rows of the source against what its load stored."""
    warehouse = warehouse_for(spark, root)

    def stored(source: DataFrame, validated: DataFrame, domain: str, columns: tuple[str, ...]) -> tuple:
        domain_ingest(validated, domain, columns, warehouse, domain)
        load = f"load_id={load_id(validated)}"
        return (domain, source.count(), spark.read.parquet(f"{warehouse}/{domain}/{load}").count(),
                spark.read.parquet(f"{warehouse}/dead_letter/domain={domain}/{load}").count())

    lines, accounts, points = _lines(spark, root), _accounts(spark, root), _points(spark, root)
    counts = [stored(lines, I.validate_inventory(lines), I.INVENTORY_DOMAIN, I.INVENTORY_COLUMNS),
              stored(accounts, I.validate_commercial(accounts), I.COMMERCIAL_DOMAIN, (*I.COMMERCIAL_COLUMNS, "ingested_at")),
              stored(points, I.validate_points(points), I.GEOSPATIAL_DOMAIN, (*I.GEO_COLUMNS, "ingested_at"))]
    # Telemetry counts distinct messages; what is kept and what is rejected come from the two jobs' own results.
    source = messages(spark, root)
    counts.append((T.DOMAIN, source.select("message_id").distinct().count(), T.valid_samples(source).count(), T.rejects(source).count()))
    return spark.createDataFrame(counts, "domain string, source_rows long, curated_rows long, rejected_rows long")


def run_rowcount_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Source versus curated plus rejected rows per domain, flagged above a 2% gap."""
    return Q.rowcount_reconcile(reconcile_counts(spark, root))


def run_freshness_gate(spark: SparkSession, root: str, as_of=DEFAULTS.run_date) -> DataFrame:
    """Whether each input domain has data recent enough for the weekly run."""
    inv = Q.latest_date(_lines(spark, root), I.INVENTORY_DOMAIN, 2, I.export_date(F.col("export_file")))
    rf = Q.latest_date(stored_value_counts(spark, root), T.DOMAIN, 1, F.col("event_date"))
    com = Q.latest_date(_accounts(spark, root), I.COMMERCIAL_DOMAIN, 7, F.to_date("updated_at"))
    geo = Q.latest_date(_points(spark, root), I.GEOSPATIAL_DOMAIN, 30, F.col("observed_date"))
    return Q.freshness_gate(inv.unionByName(rf).unionByName(com).unionByName(geo), as_of)


# ---- reference SQL (DuckDB dialect); load stamps are left out ---------------------------------

_DEC = "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$'"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), {_DEC}) THEN CAST(trim({c}) AS DOUBLE) END"


def _blank(c: str) -> str:
    return f"({c} IS NULL OR regexp_full_match({c}, '^\\s*$'))"


INVENTORY_VALIDATED_SQL = f"""WITH v AS (
  SELECT *, {_num('latitude')} AS lat, {_num('longitude')} AS lon,
    list_filter([CASE WHEN {_blank('tower_id')} THEN 'tower_id' END, CASE WHEN {_blank('sector_id')} THEN 'sector_id' END,
                 CASE WHEN {_blank('latitude')} THEN 'latitude' END, CASE WHEN {_blank('longitude')} THEN 'longitude' END],
                lambda x: x IS NOT NULL) AS missing
  FROM tower_export
),
e AS (
  SELECT *, CASE
    WHEN len(missing) > 0 THEN 'Missing required fields: [' || array_to_string(list_transform(missing, lambda m: '''' || m || ''''), ', ') || ']'
    WHEN lat IS NULL OR lon IS NULL THEN 'invalid lat/lon'
    WHEN NOT (lat BETWEEN -90 AND 90) OR NOT (lon BETWEEN -180 AND 180) THEN concat_ws('; ',
      CASE WHEN NOT (lat BETWEEN -90 AND 90) THEN 'latitude ' || CAST(lat AS VARCHAR) || ' out of range' END,
      CASE WHEN NOT (lon BETWEEN -180 AND 180) THEN 'longitude ' || CAST(lon AS VARCHAR) || ' out of range' END)
    END AS error
  FROM v
),
inventory_curated AS (
  SELECT export_file, line_no, trim(tower_id) AS tower_id, trim(sector_id) AS sector_id, lat AS latitude, lon AS longitude,
    {_num('antenna_height_m')} AS antenna_height_m,
    CASE WHEN trim(spectrum_band) IN ('700', '850', '1700', '1900', '2100', '2500', '3500', 'mmWave') THEN trim(spectrum_band) END
      AS spectrum_band,
    {_num('transmit_power_dbm')} AS transmit_power_dbm, {_num('azimuth_deg')} AS azimuth_deg, {_num('tilt_deg')} AS tilt_deg,
    trim(market_id) AS market_id, trim(site_type) AS site_type, trim(status) AS status,
    CAST(try_strptime(trim(commissioned_date), '%Y-%m-%d') AS DATE) AS commissioned_date,
    CAST(strptime(regexp_extract(export_file, '(\\d{{8}})', 1), '%Y%m%d') AS DATE) AS export_date
  FROM e WHERE error IS NULL
)"""

INVENTORY_INGEST_UNSTAMPED_SQL = INVENTORY_VALIDATED_SQL + """
SELECT tower_id, sector_id, latitude, longitude, antenna_height_m, spectrum_band, transmit_power_dbm, azimuth_deg,
  tilt_deg, market_id, site_type, status, commissioned_date, export_date FROM inventory_curated"""

INVENTORY_REJECT_ERRORS_SQL = INVENTORY_VALIDATED_SQL + """
SELECT 'network_inventory' AS domain, error FROM e WHERE error IS NOT NULL"""

INVENTORY_CURRENT_UNSTAMPED_SQL = INVENTORY_VALIDATED_SQL + """
SELECT tower_id, sector_id, latitude, longitude, antenna_height_m, spectrum_band, transmit_power_dbm, azimuth_deg,
  tilt_deg, market_id, site_type, status, commissioned_date, export_date
FROM (SELECT *, row_number() OVER (PARTITION BY sector_id ORDER BY export_date DESC, line_no DESC) AS rn
      FROM inventory_curated) WHERE rn = 1"""

SUBSCRIBER_CURRENT_SQL = """
SELECT subscriber_id, cell_id, market_id, plan_code, monthly_revenue_usd, churned, complaints_90d, nps_score, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY subscriber_id ORDER BY updated_at DESC, monthly_revenue_usd DESC NULLS LAST,
        cell_id DESC NULLS LAST, market_id DESC NULLS LAST, plan_code DESC NULLS LAST, churned DESC NULLS LAST,
        complaints_90d DESC NULLS LAST, nps_score DESC NULLS LAST) AS rn
      FROM subscriber_accounts) WHERE rn = 1"""

COMMERCIAL_INGEST_UNSTAMPED_SQL = """
SELECT subscriber_id, cell_id, market_id, plan_code, monthly_revenue_usd, churned, complaints_90d, nps_score, updated_at
FROM subscriber_accounts
WHERE subscriber_id IS NOT NULL AND NOT (cell_id IS NULL OR regexp_full_match(cell_id, '^\\s*$'))
  AND NOT (market_id IS NULL OR regexp_full_match(market_id, '^\\s*$')) AND updated_at IS NOT NULL"""

GEOSPATIAL_INGEST_UNSTAMPED_SQL = """
SELECT point_id, lower(trim(kind)) AS kind, latitude, longitude, weight, source, observed_date
FROM geo_points
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  AND lower(trim(kind)) IN ('building', 'population', 'road', 'residential', 'competitor_site', 'fiber')"""


def dead_letter_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected records per ingest domain and error text, to watch input quality between loads.

    Telemetry counts distinct messages, like its dead letters; the other domains count rows.
    """
    inv = I.validate_inventory(_lines(spark, root)).select(F.lit(I.INVENTORY_DOMAIN).alias("domain"), "error")
    rf = (T.decode(messages(spark, root)).where(F.col("error").isNotNull())
          .groupBy("message_id").agg(F.first("error").alias("error"))
          .select(F.lit(T.DOMAIN).alias("domain"), "error"))
    com = I.validate_commercial(_accounts(spark, root)).select(F.lit(I.COMMERCIAL_DOMAIN).alias("domain"), "error")
    geo = I.validate_points(_points(spark, root)).select(F.lit(I.GEOSPATIAL_DOMAIN).alias("domain"), "error")
    rejected = inv.unionByName(rf).unionByName(com).unionByName(geo).where(F.col("error").isNotNull())
    return rejected.groupBy("domain", "error").agg(F.count(F.lit(1)).alias("rejected_rows"))


def run_dead_letter_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected records per ingest domain and error."""
    return dead_letter_summary(spark, root)
