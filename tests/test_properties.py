"""Properties over generated bars: packing bars into a document and flattening
returns them; replaying polls, reordering rows and changing the partitioning
never change the summary; the summary equals a plain-Python computation."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.helpers import intraday_doc, raw_intraday
from tickline.operators.staging import stage_intraday
from tickline.operators.summary import daily_summary

DAY = datetime(2026, 3, 16, 9, 30)
price = st.decimals(min_value=Decimal("0.0001"), max_value=Decimal("99999.9999"), places=4)
bar_values = st.tuples(price, price, price, price, st.integers(min_value=0, max_value=10**9))
polls = st.lists(
    st.tuples(st.sampled_from(["AAA", "BBB"]),
              st.dictionaries(st.integers(0, 400), bar_values, min_size=1, max_size=12)),
    min_size=1, max_size=5,
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _docs(spark, generated):
    rows = []
    for n, (symbol, bars) in enumerate(generated):
        series = {
            (DAY + timedelta(minutes=m)).strftime("%Y-%m-%d %H:%M:%S"):
                {"1. open": str(o), "2. high": str(h), "3. low": str(lo), "4. close": str(c), "5. volume": str(v)}
            for m, (o, h, lo, c, v) in bars.items()
        }
        rows.append((n + 1, symbol, "1min", intraday_doc(series, symbol=symbol),
                     datetime(2026, 3, 16, 20, tzinfo=timezone.utc) + timedelta(minutes=n)))
    return raw_intraday(spark, rows)


def _expected(generated):
    newest = {}
    for symbol, bars in generated:  # later polls are stored later and win
        for minute, values in bars.items():
            newest[(symbol, minute)] = values
    days = defaultdict(list)
    for (symbol, minute), values in newest.items():
        days[symbol].append((minute, values))
    out = {}
    for symbol, bars in days.items():
        bars.sort()
        volume = sum(v[4] for _, v in bars)
        weighted = sum(v[3] * v[4] for _, v in bars)
        vwap = None if volume == 0 else (weighted / volume).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        out[symbol] = (bars[0][1][0], max(v[1] for _, v in bars), min(v[2] for _, v in bars),
                       bars[-1][1][3], volume, vwap, len(bars))
    return out


@SETTINGS
@given(generated=polls)
def test_flatten_returns_the_packed_bars(spark, generated):
    got = sorted((r["raw_id"], r["ts"], r["open_price"], r["high_price"], r["low_price"], r["close_price"],
                  r["volume"]) for r in stage_intraday(_docs(spark, generated)).collect())
    want = sorted((n + 1, DAY + timedelta(minutes=m), o, h, lo, c, v)
                  for n, (_, bars) in enumerate(generated) for m, (o, h, lo, c, v) in bars.items())
    assert got == want


@SETTINGS
@given(generated=polls, partitions=st.integers(1, 7))
def test_summary_is_exact_and_independent_of_order_copies_and_partitions(spark, generated, partitions):
    raw = _docs(spark, generated)
    want = _expected(generated)
    variants = [raw, raw.unionByName(raw).repartition(partitions), raw.orderBy("id", ascending=False).coalesce(1)]
    for frame in variants:
        got = {r["symbol"]: (r["open_price"], r["high_price"], r["low_price"], r["close_price"],
                             r["total_volume"], r["vwap"], r["record_count"])
               for r in daily_summary(frame).collect()}
        assert got == want
