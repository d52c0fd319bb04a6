"""Telemetry batch jobs: decoded samples, dead letters and RF KPIs over the whole message table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellplan.operators import rf_kpis as K
from cellplan.operators.value_counts import lookback_features
from cellplan.plans.config import DEFAULTS, warehouse_for
from cellplan.plans.sample_store import messages, samples, stored_samples, stored_value_counts
from cellplan.sources import telemetry as T
from cellplan.sources.sinks import load_id, write_dead_letters


def run_telemetry_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed valid samples, one per message_id."""
    return samples(spark, root).select(*T.SAMPLE_COLUMNS)


def run_telemetry_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Dead letters for undecodable, mistyped or incomplete messages, appended to the dead-letter table."""
    stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rejects = T.rejects(messages(spark, root), F.lit(stamp).cast("timestamp"))
    write_dead_letters(rejects, warehouse_for(spark, root), T.DOMAIN, load_id(rejects.drop("ingested_at")))
    return rejects


def run_rf_sliding_kpis(spark: SparkSession, root: str) -> DataFrame:
    """KPIs per sector over 5-minute windows sliding by 1 minute."""
    return K.sliding_kpis(stored_samples(spark, root))


def run_rf_signal_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact signal medians and percentiles per sector over all valid telemetry."""
    return stored_samples(spark, root).groupBy("sector_id").agg(*K.signal_quantile_aggs())


def run_rf_weak_signal_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of RSRP samples below -110 dBm per sector."""
    return stored_samples(spark, root).groupBy("sector_id").agg(*K.weak_share_aggs()).select(
        "sector_id", "sample_count", "weak_signal_pct")


def run_rf_dropped_call_rate(spark: SparkSession, root: str) -> DataFrame:
    """Dropped calls over call attempts per sector."""
    return stored_samples(spark, root).groupBy("sector_id").agg(*K.drop_rate_aggs())


def run_rf_throughput_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Peak over off-peak median positive throughput per sector."""
    out = stored_samples(spark, root).groupBy("sector_id").agg(*K.throughput_aggs())
    return out.withColumn("throughput_degradation_ratio",
                          F.try_divide(F.col("peak_median_mbps"), F.col("offpeak_median_mbps")))


def run_rf_kpis_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate RSRP quantiles per sector and sliding window (bounded memory per group)."""
    return K.approx_window_quantiles(stored_samples(spark, root))


def run_rf_lookback_features(spark: SparkSession, root: str, feature_date=DEFAULTS.run_date,
                             days: int = 90) -> DataFrame:
    """RF features per cell over the 90 days before the feature date."""
    return lookback_features(stored_value_counts(spark, root), feature_date, days)


# ---- reference SQL (DuckDB dialect) ----------------------------------------------------------

def _num_ok(field: str) -> str:
    return f"coalesce(json_type(txt, '$.{field}') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), true)"


VALID_SAMPLES_SQL = f"""WITH m AS (
  SELECT message_id, publish_ts, CASE WHEN octet_length(payload) > 0 THEN try(decode(payload)) END AS txt
  FROM rf_messages
),
j AS (
  SELECT message_id, publish_ts, txt FROM m
  WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
    AND {_num_ok('rsrp_dbm')} AND {_num_ok('sinr_db')} AND {_num_ok('cqi')} AND {_num_ok('throughput_mbps')}
    AND {_num_ok('call_attempts')} AND {_num_ok('dropped_calls')}
    AND coalesce(json_type(txt, '$.is_peak_hour') IN ('BOOLEAN', 'NULL'), true)
),
t AS (
  SELECT message_id, publish_ts,
    json_extract_string(txt, '$.sector_id') AS sector_id, json_extract_string(txt, '$.cell_id') AS cell_id,
    CASE WHEN regexp_matches(json_extract_string(txt, '$.event_ts'), '^\\s*\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}')
      THEN try_cast(json_extract_string(txt, '$.event_ts') AS TIMESTAMPTZ) END AS event_ts,
    CAST(json_extract(txt, '$.rsrp_dbm') AS DOUBLE) AS rsrp_raw, CAST(json_extract(txt, '$.sinr_db') AS DOUBLE) AS sinr_raw,
    CAST(json_extract(txt, '$.cqi') AS DOUBLE) AS cqi_raw, CAST(json_extract(txt, '$.throughput_mbps') AS DOUBLE) AS throughput_mbps,
    CAST(json_extract(txt, '$.is_peak_hour') AS BOOLEAN) AS is_peak_hour,
    CAST(trunc(CAST(json_extract(txt, '$.call_attempts') AS DOUBLE)) AS BIGINT) AS call_attempts,
    CAST(trunc(CAST(json_extract(txt, '$.dropped_calls') AS DOUBLE)) AS BIGINT) AS dropped_calls
  FROM j
),
v AS (
  SELECT * FROM t WHERE coalesce(sector_id, '') <> '' AND coalesce(cell_id, '') <> '' AND event_ts IS NOT NULL
),
samples AS (
  SELECT message_id, publish_ts, sector_id, cell_id, event_ts,
    CASE WHEN rsrp_raw BETWEEN -140e0 AND -44e0 THEN rsrp_raw END AS rsrp_dbm,
    CASE WHEN sinr_raw BETWEEN -20e0 AND 30e0 THEN sinr_raw END AS sinr_db,
    CASE WHEN cqi_raw BETWEEN 0e0 AND 15e0 THEN cqi_raw END AS cqi,
    throughput_mbps, is_peak_hour, call_attempts, dropped_calls,
    coalesce(rsrp_raw IS NOT NULL AND NOT (rsrp_raw BETWEEN -140e0 AND -44e0), false) AS rsrp_clipped
  FROM (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY publish_ts) AS rn FROM v) WHERE rn = 1
)"""


def _pct(col: str, p: int) -> str:
    arr = f"list_sort(list({col}) FILTER (WHERE {col} IS NOT NULL))"
    n = f"count({col})"
    return f"{arr}[CAST(least(floor({n} * {p} / 100e0), {n} - 1) AS BIGINT) + 1]"


_KPI_SQL = f"""median(rsrp_dbm) AS rsrp_median_dbm, {_pct('rsrp_dbm', 10)} AS rsrp_p10_dbm, {_pct('rsrp_dbm', 90)} AS rsrp_p90_dbm,
  median(sinr_db) AS sinr_median_db, {_pct('sinr_db', 10)} AS sinr_p10_db, median(cqi) AS cqi_median,
  count(*) FILTER (WHERE rsrp_dbm < -110e0) / nullif(count(rsrp_dbm), 0)::DOUBLE AS weak_signal_pct,
  CASE WHEN sum(coalesce(call_attempts, 0)) > 0
    THEN sum(coalesce(dropped_calls, 0)) / sum(coalesce(call_attempts, 0))::DOUBLE END AS dropped_call_rate,
  median(throughput_mbps) FILTER (WHERE is_peak_hour AND throughput_mbps > 0)
    / median(throughput_mbps) FILTER (WHERE NOT coalesce(is_peak_hour, false) AND throughput_mbps > 0)
    AS throughput_degradation_ratio"""

TELEMETRY_PARSE_SQL = VALID_SAMPLES_SQL + "\nSELECT * FROM samples"

RF_SIGNAL_QUANTILES_SQL = VALID_SAMPLES_SQL + f"""
SELECT sector_id, median(rsrp_dbm) AS rsrp_median_dbm, {_pct('rsrp_dbm', 10)} AS rsrp_p10_dbm,
  {_pct('rsrp_dbm', 90)} AS rsrp_p90_dbm, median(sinr_db) AS sinr_median_db, {_pct('sinr_db', 10)} AS sinr_p10_db,
  median(cqi) AS cqi_median
FROM samples GROUP BY sector_id"""

RF_WEAK_SIGNAL_SHARE_SQL = VALID_SAMPLES_SQL + """
SELECT sector_id, count(rsrp_dbm) AS sample_count,
  count(*) FILTER (WHERE rsrp_dbm < -110e0) / nullif(count(rsrp_dbm), 0)::DOUBLE AS weak_signal_pct
FROM samples GROUP BY sector_id"""

RF_DROPPED_CALL_RATE_SQL = VALID_SAMPLES_SQL + """
SELECT sector_id, sum(coalesce(call_attempts, 0))::BIGINT AS call_attempts, sum(coalesce(dropped_calls, 0))::BIGINT AS dropped_calls,
  CASE WHEN sum(coalesce(call_attempts, 0)) > 0
    THEN sum(coalesce(dropped_calls, 0)) / sum(coalesce(call_attempts, 0))::DOUBLE END AS dropped_call_rate
FROM samples GROUP BY sector_id"""

RF_THROUGHPUT_RATIO_SQL = VALID_SAMPLES_SQL + """
SELECT sector_id, peak AS peak_median_mbps, offpeak AS offpeak_median_mbps, peak / offpeak AS throughput_degradation_ratio
FROM (SELECT sector_id, median(throughput_mbps) FILTER (WHERE is_peak_hour AND throughput_mbps > 0) AS peak,
        median(throughput_mbps) FILTER (WHERE NOT coalesce(is_peak_hour, false) AND throughput_mbps > 0) AS offpeak
      FROM samples GROUP BY sector_id)"""

RF_SLIDING_KPIS_SQL = VALID_SAMPLES_SQL + f""",
windows AS (
  SELECT s.*, time_bucket(INTERVAL 1 MINUTE, s.event_ts) - k.k * INTERVAL 1 MINUTE AS window_start
  FROM samples s CROSS JOIN (SELECT unnest(range(5)) AS k) k
)
SELECT sector_id, first(cell_id ORDER BY event_ts DESC, cell_id DESC) AS cell_id, {_KPI_SQL},
  count(rsrp_dbm) AS sample_count, window_start
FROM windows GROUP BY sector_id, window_start"""

RF_LOOKBACK_FEATURES_SQL = VALID_SAMPLES_SQL + f"""
SELECT cell_id, DATE '2025-03-31' AS feature_date, {_KPI_SQL}
FROM samples
WHERE event_ts >= TIMESTAMPTZ '2025-03-31 00:00:00+00' - INTERVAL 90 DAY AND event_ts < TIMESTAMPTZ '2025-03-31 00:00:00+00'
GROUP BY cell_id"""


def sector_kpi_daily(samples_df: DataFrame) -> DataFrame:
    """The RF KPIs per sector and UTC day, exact, from the valid samples of that day."""
    out = K.kpis(samples_df.withColumn("day", F.to_date("event_ts")), ["sector_id", "day"], with_cell=True)
    return out.select("sector_id", "day", "cell_id", *K.KPI_COLUMNS, "sample_count")


def run_sector_kpi_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily radio KPIs per sector over all valid telemetry."""
    return sector_kpi_daily(stored_samples(spark, root))


SECTOR_KPI_DAILY_SQL = VALID_SAMPLES_SQL + f"""
SELECT sector_id, CAST(event_ts AS DATE) AS day, first(cell_id ORDER BY event_ts DESC, cell_id DESC) AS cell_id, {_KPI_SQL},
  count(rsrp_dbm) AS sample_count
FROM samples GROUP BY sector_id, CAST(event_ts AS DATE)"""


def interference_hotspots(window_kpis: DataFrame, max_sinr_p10_db: float = 0.0, min_windows: int = 5,
                          slide_seconds: int = 60) -> DataFrame:
    """Runs of consecutive windows (one slide apart) in which a sector's SINR p10 stays below a threshold.

    Windows of a sector are bounded by the time span, not by the data volume, so the
    per-sector ordering is a bounded window; runs are found as gaps and islands.
    """
    low = window_kpis.where(F.col("sinr_p10_db") < F.lit(max_sinr_p10_db)).select(
        "sector_id", "window_start", "sinr_p10_db")
    step = F.col("window_start").cast("long") / F.lit(slide_seconds)
    order = Window.partitionBy("sector_id").orderBy("window_start")
    runs = low.withColumn("_run", step - F.row_number().over(order))
    out = runs.groupBy("sector_id", "_run").agg(
        F.min("window_start").alias("first_window_start"), F.max("window_start").alias("last_window_start"),
        F.count(F.lit(1)).alias("windows"), F.min("sinr_p10_db").alias("min_sinr_p10_db"))
    return out.where(F.col("windows") >= min_windows).drop("_run")


def run_interference_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Sectors whose SINR p10 stays below 0 dB for at least five consecutive sliding windows."""
    return interference_hotspots(K.sliding_kpis(stored_samples(spark, root)))


INTERFERENCE_HOTSPOTS_SQL = RF_SLIDING_KPIS_SQL.replace("\nSELECT sector_id, first(cell_id", ",\nkpis AS (SELECT sector_id, first(cell_id", 1) + """),
low AS (SELECT sector_id, window_start, sinr_p10_db,
          epoch(window_start) / 60 - row_number() OVER (PARTITION BY sector_id ORDER BY window_start) AS run
        FROM kpis WHERE sinr_p10_db < 0e0)
SELECT sector_id, min(window_start) AS first_window_start, max(window_start) AS last_window_start,
  count(*) AS windows, min(sinr_p10_db) AS min_sinr_p10_db
FROM low GROUP BY sector_id, run HAVING count(*) >= 5"""
