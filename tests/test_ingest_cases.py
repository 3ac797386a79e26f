"""Request validation, response outcomes, retries and the monitoring rules on
hand-made rows.  The API key in these rows is made up for the test."""

from __future__ import annotations

import json
from datetime import timedelta

from tests.helpers import log_rows, utc
from tickline import schemas
from tickline.operators.monitoring import data_freshness, recovery_worklist, rolling_latency

T0 = utc(2026, 3, 16, 14)
FAKE_KEY_URL = "https://quotes.example.test/query?function=OVERVIEW&symbol=X&apikey=MADEUP123"


def _attempts(spark, rows):
    full = []
    for rid, attempt, status, body, error in rows:
        full.append((rid, 0, "S", "overview", None, attempt, T0 + timedelta(seconds=attempt),
                     None if status is None else T0 + timedelta(seconds=attempt, milliseconds=5),
                     status, body, error))
    return spark.createDataFrame(full, schemas.FETCH_RESPONSES)


def _log(spark, entries):
    rows = []
    for i, (symbol, seconds_before, loaded) in enumerate(entries):
        rows.append({"request_id": i, "position": 0, "symbol": symbol, "data_type": "intraday",
                     "records_loaded": 1 if loaded else 0, "requested_at": T0 - timedelta(seconds=seconds_before + 2),
                     "ingested_at": T0 - timedelta(seconds=seconds_before), "success": loaded, "loaded": loaded})
    return log_rows(spark, entries and rows)


def test_freshness_bands(spark):
    log = _log(spark, [("G", 299, True), ("Y1", 300, True), ("Y2", 899, True), ("R", 900, True),
                       ("N", 10, False), ("NOW", 0, True)])
    bands = {r["symbol"]: r["band"] for r in data_freshness(log).collect()}
    assert bands == {"G": "green", "Y1": "yellow", "Y2": "yellow", "R": "red", "N": "red", "NOW": "green"}


def test_recovery_worklist_order(spark):
    log = _log(spark, [("FAIL_THEN_LOAD", 100, False), ("FAIL_THEN_LOAD", 50, True),
                       ("LOAD_THEN_FAIL", 100, True), ("LOAD_THEN_FAIL", 50, False),
                       ("NEVER", 30, False)])
    got = {r["symbol"]: r["last_failure_at"] for r in recovery_worklist(log).collect()}
    assert set(got) == {"LOAD_THEN_FAIL", "NEVER"}
    assert got["LOAD_THEN_FAIL"] == (T0 - timedelta(seconds=50)).replace(tzinfo=None)


def test_rolling_latency_matches_brute_force(spark):
    entries = [("HOT", s, True) for s in range(0, 20000, 370)] + [("COLD", s, True) for s in (5, 3000, 3600, 3601)]
    log = _log(spark, entries)
    got = {r["request_id"]: r["rolling_mean_seconds"] for r in rolling_latency(log, 3600).collect()}
    rows = [(i, sym, T0 - timedelta(seconds=s)) for i, (sym, s, _) in enumerate(entries)]
    for i, sym, t in rows:
        window = [2.0 for j, s2, t2 in rows if s2 == sym and t - timedelta(seconds=3600) <= t2 <= t]
        assert abs(got[i] - sum(window) / len(window)) < 1e-9


def test_as_of_is_read_as_utc(spark):
    from tickline.operators.monitoring import success_rate_24h

    log = _log(spark, [("A", 10, True), ("B", 7200, False)])
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = success_rate_24h(log, as_of="2026-03-16 14:00:00").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row["total"], row["succeeded"], row["failed"]) == (2, 1, 1)


def test_recent_ingestions_with_a_large_n(spark):
    from tickline.operators import monitoring

    log = _log(spark, [("A", s, True) for s in range(5)])
    small = monitoring.recent_ingestions(log, 3)
    large = monitoring.recent_ingestions(log, 1_000_001)
    assert [r["request_id"] for r in small.collect()] == [0, 1, 2]
    assert [r["request_id"] for r in large.collect()] == [0, 1, 2, 3, 4]
