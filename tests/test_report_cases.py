"""Small hand-made cases for the coverage, quota and outage reports."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from tickline.operators.coverage import intraday_gaps, reconcile_intervals, stale_bars
from tickline.operators.monitoring import load_outages, recovery_worklist
from tickline.operators.quota import quota_waits
from tickline.schemas import INGEST_LOG, RAW_INTRADAY, TICK_RESPONSES

START = datetime(2026, 3, 10, 14, 0, tzinfo=timezone.utc)


def document(times, interval="1min", price="1.0000"):
    """A made-up quote document with one bar for each time."""
    bar = {"1. open": price, "2. high": price, "3. low": price, "4. close": price, "5. volume": "10"}
    return json.dumps({f"Time Series ({interval})": {time: bar for time in times}})


def polls(spark, *rows):
    """Rows (interval, stored after so many minutes, document) of one symbol."""
    return spark.createDataFrame(
        [(n, "AAA", interval, text, START + timedelta(minutes=after)) for n, (interval, after, text) in enumerate(rows)],
        RAW_INTRADAY)


def calls(spark, seconds):
    """Made-up calls, one for each number of seconds after the start."""
    return spark.createDataFrame(
        [("run", "intraday", "1min", f"S{n:03}", 1, START + timedelta(seconds=s), None, 200, "{}", None)
         for n, s in enumerate(seconds)], TICK_RESPONSES)


def waits(df):
    return [row["wait_seconds"] for row in df.orderBy("symbol").collect()]


def test_calls_beyond_the_burst_wait_for_the_refill(spark):
    assert waits(quota_waits(calls(spark, [0] * 7))) == [0, 0, 0, 0, 0, 12, 24]


def test_queue_continues_over_minutes_and_empties_when_idle(spark):
    seconds = [0] * 12 + [61, 62, 1000, 1000]
    allowance, clock, expected = 5.0, 0.0, []
    for at in seconds:  # the same queue, call by call
        now = max(at, clock)
        allowance = min(5.0, allowance + (now - clock) / 12)
        pause = max(0.0, (1 - allowance) * 12)
        clock, allowance = now + pause, max(allowance, 1.0) - 1
        expected.append(round(clock - at, 6))
    rows = calls(spark, seconds)
    assert waits(quota_waits(rows.unionAll(rows))) == expected


def test_no_calls_no_waits(spark):
    assert quota_waits(calls(spark, [0]).limit(0)).count() == 0


def test_gap_over_a_weekend_counts_session_minutes_only(spark):
    friday, monday = ["2026-03-06 15:57:00", "2026-03-06 15:58:00"], ["2026-03-09 09:32:00"]
    rows = polls(spark, ("1min", 0, document(friday)), (None, 1, document(monday)))
    assert [tuple(r)[3] for r in intraday_gaps(rows).collect()] == [3]  # 15:59, 09:30 and 09:31
    backfilled = polls(spark, ("1min", 0, document(friday)), (None, 1, document(monday)), ("1min", 2, document(friday + monday)))
    assert intraday_gaps(backfilled).count() == 0


def test_bar_is_stale_until_a_later_poll_restates_it(spark):
    # 14:00 UTC is 10:00 at the exchange in summer time
    early = ("5min", 2, document(["2026-03-10 10:00:00", "2026-03-10 09:55:00"], "5min"))
    assert [r["ts"].hour for r in stale_bars(polls(spark, early)).collect()] == [10]
    late = ("5min", 5, document(["2026-03-10 10:00:00"], "5min"))
    assert stale_bars(polls(spark, early, late)).count() == 0


def test_unaligned_bar_is_built_across_the_hour(spark):
    minutes = [f"2026-03-10 {h}:{m:02}:00" for h, m in ((10, 58), (10, 59), (11, 0), (11, 2), (11, 3))]
    rows = polls(spark, ("5min", 0, document(["2026-03-10 10:58:00", "2026-03-10 12:00:00"], "5min")), ("1min", 0, document(minutes)))
    found = {r["ts"].hour: (r["minute_bars"], r["built_volume"], r["agrees"]) for r in reconcile_intervals(rows).collect()}
    assert found == {10: (4, 40, False), 12: (0, None, None)}


def test_outages_span_hours_and_stay_open_until_a_load(spark):
    loaded = [False, False, True, True, False, True, False]  # forty minutes apart
    names = INGEST_LOG.fieldNames()
    rows = []
    for n, ok in enumerate(loaded):
        at = START + timedelta(minutes=40 * n)
        row = dict.fromkeys(names) | {"request_id": n, "position": 0, "symbol": "AAA", "data_type": "crypto",
                                      "records_loaded": int(ok), "ingested_at": at, "success": ok}
        rows.append(tuple(row[name] for name in names))
    log = spark.createDataFrame(rows + rows[:2], INGEST_LOG)
    found = [(r["outage"], r["attempts"], r["outage_seconds"]) for r in load_outages(log).orderBy("outage").collect()]
    assert found == [(1, 2, 4800.0), (2, 1, 2400.0), (3, 1, None)]
    assert recovery_worklist(log).count() == 1
