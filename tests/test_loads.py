"""Stored tables keep earlier loads, take a repeated load once, and can be replaced by an empty result."""

import datetime as dt

from pyspark.sql import functions as F
from cellplan.operators.quality import feature_contract_check
from cellplan.plans import ingest as G
from cellplan.plans import telemetry as PT
from cellplan.sources import ingest as I
from cellplan.sources import sinks as S
from cellplan.sources import telemetry as T

MESSAGE = "message_id long, publish_ts timestamp, payload binary"


def _lines(spark, rows):
    """Made-up export lines: (file, line, sector, latitude, tilt)."""
    fields = {"tower_id": "T1", "longitude": "5", "status": "active", "spectrum_band": "700"}
    full = [tuple([f, n, *[{**fields, "sector_id": s, "latitude": lat, "tilt_deg": tilt}.get(c) for c in I.INVENTORY_FIELDS]])
            for f, n, s, lat, tilt in rows]
    return spark.createDataFrame(full, "export_file string, line_no long, " + ", ".join(f"{c} string" for c in I.INVENTORY_FIELDS))


def test_loads_are_appended_and_a_retry_adds_nothing(spark, tmp_path):
    first = _lines(spark, [("a_20250302.csv", 2, "S1", "40", "1"), ("a_20250302.csv", 3, "S2", "abc", "1")])
    second = _lines(spark, [("b_20250302.csv", 2, "S3", "41", "2"), ("b_20250302.csv", 3, "S4", None, "2")])
    for lines in (first, second, first):
        G.inventory_ingest_job(lines, str(tmp_path))
    assert sorted(r[0] for r in spark.read.parquet(f"{tmp_path}/network_inventory").select("sector_id").collect()) == ["S1", "S3"]
    assert sorted(r[0] for r in spark.read.parquet(f"{tmp_path}/dead_letter").select("error").collect()) == \
        ["Missing required fields: ['latitude']", "invalid lat/lon"]


def test_current_inventory_keeps_sectors_that_a_later_load_lacks(spark, tmp_path):
    G.merge_inventory(_lines(spark, [("a_20250302.csv", 2, "S1", "40", "1"), ("a_20250302.csv", 3, "S2", "40", "1")]), str(tmp_path))
    now = G.merge_inventory(_lines(spark, [("b_20250330.csv", 2, "S1", "40", "7")]), str(tmp_path))
    assert {r["sector_id"]: r["tilt_deg"] for r in now.collect()} == {"S1": 7.0, "S2": 1.0}
    old = G.merge_inventory(_lines(spark, [("a_20250302.csv", 2, "S1", "40", "1")]), str(tmp_path))
    assert {r["sector_id"]: r["tilt_deg"] for r in old.collect()} == {"S1": 7.0, "S2": 1.0}


def test_an_empty_rerun_replaces_its_date_only(spark, tmp_path):
    path, rows = f"{tmp_path}/t", spark.createDataFrame([("x", dt.date(2025, 1, 1))], "v string, day date")
    for day in (dt.date(2025, 1, 1), dt.date(2025, 1, 2)):
        S.replace_value(rows, path, "day", day)
    S.replace_value(rows.limit(0), path, "day", dt.date(2025, 1, 1))
    assert [r["day"] for r in spark.read.parquet(path).collect()] == [dt.date(2025, 1, 2)]


def test_messages_must_be_one_standard_object_with_text_ids(spark):
    # Made-up payloads; only the first two are valid.
    good = '{"sector_id":"S","cell_id":"C","event_ts":"2025-03-29T00:00:00Z"%s}'
    payloads = [good % '', good % ',"diag":{"a":"} x"},"call_attempts":1e30', good % '' + ' x', good % '' + good % '', good % '' + ',' + good % '',
                good % ',"throughput_mbps":NaN', (good % '').replace('"S"', '5'), (good % '').replace('"C"', '{"a":1}')]
    rows = [(k, dt.datetime(2025, 3, 29), p.encode()) for k, p in enumerate(payloads)]
    out = {r["message_id"]: r for r in T.decode(spark.createDataFrame(rows, MESSAGE)).collect()}
    assert [k for k, r in out.items() if r["error"] is None] == [0, 1]
    assert out[1]["call_attempts"] is None


def test_merges_keep_rows_when_columns_change(spark, tmp_path):
    newest = lambda rows: rows.groupBy("k").agg(*[F.max_by(c, "v").alias(c) for c in rows.columns if c != "k"])
    for rows, schema in (([(1, 1), (2, 1)], "k int, v int"), ([(2, 2, "x"), (3, 1, "y")], "k int, v int, extra string"), ([(4, 1)], "k int, v int")):
        out = S.upsert(spark.createDataFrame(rows, schema), str(tmp_path / "t"), newest)
    assert sorted(map(tuple, out.select("k", "v", "extra").collect())) == [(1, 1, None), (2, 2, "x"), (3, 1, "y"), (4, 1, None)]


def test_ids_of_any_white_space_count_as_missing(spark):
    row = ("\t\n", dt.date(2025, 1, 1), "m", 8, dt.datetime(2025, 1, 1))
    out = feature_contract_check(spark.createDataFrame([row], "cell_id string, feature_date date, market_id string, resolution long, created_at timestamp"))
    assert out.first()["errors"] == ["cell_id is required but null"]


def test_stored_loads_match_their_sources(spark, small_root):
    rows = {r["domain"]: r for r in G.run_rowcount_reconcile(spark, small_root).collect()}
    assert len(rows) == 4 and all(r["passed"] and r["curated_rows"] > 0 for r in rows.values())
    assert PT.run_telemetry_rejects(spark, small_root).count() == rows["rf_performance"]["rejected_rows"]
    short = spark.createDataFrame([("d", 100, 90, 5)], "domain string, source_rows long, curated_rows long, rejected_rows long")
    assert not G.Q.rowcount_reconcile(short).first()["passed"]
