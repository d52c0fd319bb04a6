"""Telemetry messages: decode UTF-8 JSON payloads into typed samples or dead letters.

Decoding is a pure column expression (``from_json`` with a corrupt-record
column), so it runs inside whole-stage code generation on the executors and
works the same on a batch table and a stream.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellplan.functions.messages import missing_fields_error

DOMAIN = "rf_performance"
MEASURES = ("rsrp_dbm", "sinr_db", "cqi", "throughput_mbps", "call_attempts", "dropped_calls")
REQUIRED = ("sector_id", "cell_id", "event_ts")

# Numbers are read as doubles so that 2 and 2.0 are both accepted; a quoted number or a
# non-boolean flag makes the record corrupt.
PAYLOAD_SCHEMA = T.StructType([
    T.StructField("sector_id", T.StringType()),
    T.StructField("cell_id", T.StringType()),
    T.StructField("event_ts", T.StringType()),
    T.StructField("rsrp_dbm", T.DoubleType()),
    T.StructField("sinr_db", T.DoubleType()),
    T.StructField("cqi", T.DoubleType()),
    T.StructField("throughput_mbps", T.DoubleType()),
    T.StructField("is_peak_hour", T.BooleanType()),
    T.StructField("call_attempts", T.DoubleType()),
    T.StructField("dropped_calls", T.DoubleType()),
    T.StructField("_corrupt", T.StringType()),
])
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
                "columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"}

# Valid radio ranges (inclusive); values outside become NULL, never clamped.
RSRP_RANGE = (-140.0, -44.0)
SINR_RANGE = (-20.0, 30.0)
CQI_RANGE = (0.0, 15.0)

ISO_DATETIME = r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}"

SAMPLE_COLUMNS = ("message_id", "publish_ts", "sector_id", "cell_id", "event_ts", "rsrp_dbm", "sinr_db", "cqi",
                  "throughput_mbps", "is_peak_hour", "call_attempts", "dropped_calls", "rsrp_clipped")


def _in_range(col: Column, bounds: tuple[float, float]) -> Column:
    return F.when(col.between(F.lit(bounds[0]), F.lit(bounds[1])), col)


def _one_object(text: Column) -> Column:
    """Whether nothing follows the JSON object; the parser itself stops at its end."""
    whole = text.rlike(r"\}\s*$")
    # Only text with something odd behind a brace is parsed again, as the single element of an array.
    alone = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", JSON_OPTIONS)) == 1
    searched = whole & F.when(text.rlike(r"\}\s*[^\s,}\]]") | text.rlike(r"\}\s*,\s*\{"), F.coalesce(alone, F.lit(False))).otherwise(F.lit(True))
    # Nearly all messages end with their only closing brace, which is found much faster than by patterns.
    return F.when(text.endswith("}") & (F.instr(text, "}") == F.length(text)), F.lit(True)).otherwise(searched)


def _quoted(text: Column, value: Column, name: str) -> Column:
    """Whether a field that is present was given as a JSON string."""
    return value.isNull() | text.contains(f'"{name}":"') | text.rlike(f'"{name}"\\s*:\\s*"')


def decode(messages: DataFrame) -> DataFrame:
    """Add typed sample columns and an ``error`` column (NULL for valid messages).

    Input columns: message_id, publish_ts, payload (binary). Output keeps them.
    """
    text = F.col("payload").cast("string")
    utf8_ok = F.expr("is_valid_utf8(CAST(payload AS STRING))")
    parsed = F.from_json(text, PAYLOAD_SCHEMA, JSON_OPTIONS)
    # The one-element generator is an evaluation barrier: filters on the decoded fields
    # cannot be pushed below it, so each payload is parsed once, not once per reference.
    strict = _one_object(text)
    df = messages.select("message_id", "publish_ts", "payload", utf8_ok.alias("_utf8"), F.when(utf8_ok, strict).alias("_strict"),
                         F.explode(F.array(F.when(utf8_ok, parsed))).alias("_p"))
    p = F.col("_p")
    ts_text = p["event_ts"]
    event_ts = F.when(ts_text.rlike(ISO_DATETIME), F.expr("try_cast(_p.event_ts AS TIMESTAMP)"))
    missing = missing_fields_error([(name, p[name].isNull() | (p[name] == F.lit(""))) for name in REQUIRED])
    typed = reduce(and_, [_quoted(text, p[name], name) for name in REQUIRED])
    error = (F.when(~F.col("_utf8"), F.lit("payload is not valid UTF-8"))
             .when(p.isNull(), F.lit("empty payload"))
             .when(p["_corrupt"].isNotNull() | ~F.col("_strict") | ~typed, F.lit("malformed JSON or wrong field type"))
             .when(missing.isNotNull(), missing)
             .when(F.col("_event_ts").isNull(), F.lit("invalid event_ts")))
    rsrp = p["rsrp_dbm"]
    return (df.withColumn("_event_ts", event_ts)
              .withColumn("error", error)
              .select("message_id", "publish_ts", "payload",
                      p["sector_id"].alias("sector_id"), p["cell_id"].alias("cell_id"),
                      F.col("_event_ts").alias("event_ts"),
                      _in_range(rsrp, RSRP_RANGE).alias("rsrp_dbm"),
                      _in_range(p["sinr_db"], SINR_RANGE).alias("sinr_db"),
                      _in_range(p["cqi"], CQI_RANGE).alias("cqi"),
                      p["throughput_mbps"].alias("throughput_mbps"),
                      p["is_peak_hour"].alias("is_peak_hour"),
                      F.expr("try_cast(_p.call_attempts AS BIGINT)").alias("call_attempts"),
                      F.expr("try_cast(_p.dropped_calls AS BIGINT)").alias("dropped_calls"),
                      F.coalesce(rsrp.isNotNull() & ~rsrp.between(F.lit(RSRP_RANGE[0]), F.lit(RSRP_RANGE[1])),
                                 F.lit(False)).alias("rsrp_clipped"),
                      "error"))


def first_delivery(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """One row per message_id: the earliest publish (redeliveries carry the same payload)."""
    payload = [c for c in columns if c not in ("message_id",)]
    # Few messages are redelivered: brought together first, they are sorted once instead of before and after the shuffle.
    first = rows.repartition("message_id").groupBy("message_id").agg(F.min_by(F.struct(*payload), F.col("publish_ts")).alias("_r"))
    return first.select("message_id", *[F.col(f"_r.{c}").alias(c) for c in payload])


def valid_samples(messages: DataFrame) -> DataFrame:
    """Typed valid samples, one per message_id (first publish), out-of-range radio values NULL.

    Decoding and the validity filter run before the dedup shuffle, so only the
    compact typed columns of valid messages cross the network.
    """
    decoded = decode(messages).where(F.col("error").isNull())
    return first_delivery(decoded.select(*SAMPLE_COLUMNS), SAMPLE_COLUMNS)


def rejects(messages: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Dead letters, one per distinct invalid message_id, with the payload as text."""
    stamp = ingested_at if ingested_at is not None else F.current_timestamp()
    bad = decode(messages).where(F.col("error").isNotNull())
    bad = bad.select("message_id", "publish_ts",
                     F.expr("make_valid_utf8(CAST(payload AS STRING))").alias("record"), "error")
    first = first_delivery(bad, ("message_id", "publish_ts", "record", "error"))
    return first.select(F.lit(DOMAIN).alias("domain"), "record", "error", stamp.alias("ingested_at"))
