"""Hand-computed daily summaries: the newest poll wins, nulls are kept where the
rules say so, zero volume gives no VWAP and the VWAP is rounded once."""

from __future__ import annotations

from decimal import Decimal

from tests.helpers import bar, intraday_doc, raw_intraday, utc
from tickline.operators.latest import latest_bars
from tickline.operators.summary import daily_summary, session_open_close

D = Decimal


def _raw(spark):
    poll1 = {
        "2026-03-16 09:30:00": bar("10", "11", "9.5", "10.5", 100),
        "2026-03-16 09:31:00": bar("10.5", "12", "10", "11.5", 200),
    }
    poll2 = {
        "2026-03-16 09:31:00": bar("10.5", "12.5", "10", "12", 300),
        "2026-03-16 09:32:00": bar("12", "12", "9", "11", 100),
    }
    zero = {"2026-03-16 09:30:00": bar("5", "5", "5", "5", 0)}
    nul = {
        "2026-03-16 09:30:00": bar(None, "3", "1", None, 100),
        "2026-03-16 09:31:00": bar("2", "4", "2", "4", 100),
    }
    rows = [
        (1, "AAA", "1min", intraday_doc(poll1), utc(2026, 3, 16, 13, 32)),
        (2, "AAA", None, intraday_doc(poll2), utc(2026, 3, 16, 13, 37)),
        (2, "AAA", None, intraday_doc(poll2), utc(2026, 3, 16, 13, 37)),  # stored twice
        (3, "ZERO", "1min", intraday_doc(zero, symbol="ZERO"), utc(2026, 3, 16, 13, 32)),
        (4, "NUL", "1min", intraday_doc(nul, symbol="NUL"), utc(2026, 3, 16, 13, 32)),
        # a 5-minute poll of AAA is staged but never mixed into the 1-minute summary
        (5, "AAA", "5min", intraday_doc({"2026-03-16 09:30:00": bar("1", "99", "1", "1", 1000)}, "5min"),
         utc(2026, 3, 16, 13, 40)),
    ]
    return raw_intraday(spark, rows)


def test_daily_summary_rules(spark):
    got = {r["symbol"]: r.asDict() for r in daily_summary(_raw(spark)).collect()}
    assert set(got) == {"AAA", "ZERO", "NUL"}
    aaa = got["AAA"]
    prices = (aaa["open_price"], aaa["high_price"], aaa["low_price"], aaa["close_price"])
    assert prices == (D("10"), D("12.5"), D("9"), D("11"))
    assert (aaa["total_volume"], aaa["vwap"], aaa["record_count"]) == (500, D("11.5000"), 3)
    assert got["ZERO"]["vwap"] is None and got["ZERO"]["total_volume"] == 0
    nul = got["NUL"]
    assert nul["open_price"] is None and nul["close_price"] == D("4")
    assert (nul["total_volume"], nul["vwap"], nul["record_count"]) == (200, D("2.0000"), 2)


def test_vwap_rounds_once(spark):
    bars = {f"2026-03-16 09:{m:02d}:00": bar("1", "1", "1", "1.0000", 1) for m in range(0)}
    bars["2026-03-16 09:30:00"] = bar("1", "1", "1", "1.0000", 501)
    bars["2026-03-16 09:31:00"] = bar("1", "1.0001", "1", "1.0001", 499)
    raw = raw_intraday(spark, [(1, "R", "1min", intraday_doc(bars, symbol="R"), utc(2026, 3, 16, 14))])
    assert daily_summary(raw).first()["vwap"] == D("1.0000")


def test_replaying_a_poll_changes_nothing(spark):
    raw = _raw(spark)
    again = raw.unionByName(raw.where("id = 1"))
    assert sorted(daily_summary(raw).collect()) == sorted(daily_summary(again).collect())


def test_latest_bars_keeps_newest_version_per_interval(spark):
    rows = latest_bars(_raw(spark)).where("symbol = 'AAA'").collect()
    by_key = {(r["interval"], r["ts"].strftime("%H:%M")): r for r in rows}
    assert set(by_key) == {("1min", "09:30"), ("1min", "09:31"), ("1min", "09:32"), ("5min", "09:30")}
    assert by_key[("1min", "09:31")]["raw_id"] == 2 and by_key[("1min", "09:31")]["volume"] == 300


def test_session_open_close_keeps_nulls(spark):
    row = session_open_close(_raw(spark)).where("symbol = 'NUL'").first()
    assert row["open_price"] is None and row["close_price"] == D("4")
    assert row["first_bar_ts"].strftime("%H:%M") == "09:30" and row["last_bar_ts"].strftime("%H:%M") == "09:31"
