"""Validation of raw records: telemetry payloads and inventory lines, with deliberately broken input."""

import datetime as dt

from cellplan.sources import ingest as I
from cellplan.sources import telemetry as T

TS = dt.datetime(2025, 3, 29, 0, 0, 0)


def _decode(spark, payloads):
    rows = [(i, TS + dt.timedelta(seconds=i), p) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "message_id long, publish_ts timestamp, payload binary")
    return {r["message_id"]: r for r in T.decode(df).collect()}


def test_telemetry_decode_cases(spark):
    # Made-up telemetry payloads for the test, several deliberately corrupted.
    good = b'{"sector_id":"S1","cell_id":"C1","event_ts":"2025-03-29T00:00:01Z","rsrp_dbm":-150,"sinr_db":5,"cqi":7}'
    payloads = [
        good,
        b'{"sector_id":"S1","cell_id":"C1","event_ts":"2025-03-29 00:00:01","rsrp_dbm":-44,"cqi":15}',
        b"{'sector_id':'S1'}",
        b'{"sector_id":"S1","cell_id":"C1","event_ts":"2025-03-29T00:00:01Z","rsrp_dbm":"-90"}',
        b"",
        b'{"sector_id":"S1","cell_id":"\xff\xfe","event_ts":"2025-03-29T00:00:01Z"}',
        b'{"cell_id":"","event_ts":null}',
        b'{"sector_id":"S1","cell_id":"C1","event_ts":"2025-03-29"}',
        b'{"sector_id":"S1","cell_id":"C1","event_ts":"2025-03-29T00:00:01+00:00","is_peak_hour":"yes"}',
        b'{"sector_id":"S1","cell_id":"C1","event_ts":"2025-03-29T00:00:01Z","rsrp_dbm":-140.0,"dropped_calls":null}',
    ]
    rows = _decode(spark, payloads)
    assert rows[0]["error"] is None and rows[0]["rsrp_dbm"] is None and rows[0]["rsrp_clipped"] is True
    assert rows[0]["sinr_db"] == 5.0 and rows[0]["cqi"] == 7.0
    assert rows[1]["error"] is None and rows[1]["rsrp_dbm"] == -44.0 and rows[1]["event_ts"] == dt.datetime(2025, 3, 29, 0, 0, 1)
    assert rows[2]["error"] is not None and rows[3]["error"] is not None
    assert rows[4]["error"] == "empty payload"
    assert rows[5]["error"] == "payload is not valid UTF-8"
    assert rows[6]["error"] == "Missing required fields: ['sector_id', 'cell_id', 'event_ts']"
    assert rows[7]["error"] == "invalid event_ts"
    assert rows[8]["error"] is not None
    assert rows[9]["error"] is None and rows[9]["rsrp_dbm"] == -140.0 and rows[9]["dropped_calls"] is None
    assert rows[9]["rsrp_clipped"] is False


def test_redelivery_keeps_first_publish(spark):
    payload = b'{"sector_id":"S1","cell_id":"C1","event_ts":"2025-03-29T00:00:01Z","rsrp_dbm":-90}'
    df = spark.createDataFrame([(7, TS + dt.timedelta(hours=2), payload), (7, TS, payload)],
                               "message_id long, publish_ts timestamp, payload binary")
    rows = T.valid_samples(df).collect()
    assert len(rows) == 1 and rows[0]["publish_ts"] == TS


def test_inventory_line_checks(spark):
    cols = I.INVENTORY_FIELDS
    # Made-up export lines for the test, several deliberately broken.
    lines = [
        ("T1", "T1-1", "40.1", "-82.9", "30", " 700 ", "40", "10", "2", " kestrel ", "macro", " Active ", "2020-01-02"),
        ("  ", "T2-1", "abc", "-82.9", None, "mmwave", "n/a", None, None, None, None, None, "01/02/2020"),
        ("T3", "T3-1", "95", "-200", None, "2100MHz", None, None, None, None, None, None, None),
        ("T4", "T4-1", "40.1N", "-82.9", None, "mmWave", None, None, None, None, None, None, None),
        ("T5", "T5-1", "-90", "180", None, "600", None, None, None, None, None, None, None),
    ]
    df = spark.createDataFrame([("f_20250302.csv", i + 2, *row) for i, row in enumerate(lines)],
                               "export_file string, line_no long, " + ", ".join(f"{c} string" for c in cols))
    rows = {r["line_no"]: r for r in I.validate_inventory(df).collect()}
    assert rows[2]["error"] is None and rows[2]["spectrum_band"] == "700" and rows[2]["status"] == "Active"
    assert rows[2]["export_date"] == dt.date(2025, 3, 2) and rows[2]["commissioned_date"] == dt.date(2020, 1, 2)
    assert rows[3]["error"] == "Missing required fields: ['tower_id']"
    assert rows[4]["error"] == "latitude 95.0 out of range; longitude -200.0 out of range"
    assert rows[5]["error"] == "invalid lat/lon"
    assert rows[6]["error"] is None and rows[6]["spectrum_band"] is None
    assert '"tower_id":"  "' in rows[3]["record"] and '"antenna_height_m":null' in rows[3]["record"]
