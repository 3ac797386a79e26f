"""Correlations of made-up markets, compared with a plain calculation per pair."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import bar, intraday_doc, raw_intraday, utc
from tickline.operators import correlation
from tickline.operators.correlation import correlate_symbols

DAYS = [datetime(2026, 3, 2, 9, 30), datetime(2026, 3, 3, 9, 30), datetime(2026, 3, 4, 23, 50)]


def market(spark, closes: dict[str, dict[datetime, float]]):
    """One stored document for each symbol, made up from its closes."""
    return raw_intraday(spark, [
        (n, symbol, "1min", intraday_doc({str(ts): bar(1, 1, 1, close, 1) for ts, close in bars.items()}, symbol=symbol), utc(2026, 3, 6))
        for n, (symbol, bars) in enumerate(closes.items())])


def expected(closes: dict[str, dict[datetime, float]]) -> dict[tuple[str, str], tuple[int, float | None]]:
    minute = timedelta(minutes=1)
    changes = {symbol: {ts: close / bars[ts - minute] - 1 for ts, close in bars.items() if bars.get(ts - minute)} for symbol, bars in closes.items()}
    pairs = {}
    for a, b in combinations(sorted(changes), 2):
        if shared := sorted(changes[a].keys() & changes[b].keys()):
            x, y = (np.array([changes[s][ts] for ts in shared]) for s in (a, b))
            varied = x.min() < x.max() and y.min() < y.max()
            pairs[a, b] = len(shared), float(np.corrcoef(x, y)[0, 1]) if varied else None
    return pairs


def found(df) -> dict[tuple[str, str], tuple[int, float | None]]:
    rows = df.collect()
    pairs = {(r.symbol_a, r.symbol_b): (r.minutes, r.correlation) for r in rows}
    assert len(pairs) == len(rows)
    return pairs


def assert_same_pairs(got, want) -> None:
    assert got.keys() == want.keys()
    for pair, (minutes, value) in want.items():
        assert got[pair] == (minutes, value if value is None else pytest.approx(value, abs=1e-9)), pair


@pytest.mark.parametrize("blocks", [1, 5])
def test_every_pair_over_several_days(spark, monkeypatch, blocks):
    """Missing minutes, sparse symbols, bars across midnight, and names beyond ASCII."""
    monkeypatch.setattr(correlation, "LEAST_BLOCKS", blocks)
    draw = random.Random(5)
    times = [start + timedelta(minutes=n) for start in DAYS for n in range(20)]
    closes = {symbol: {ts: round(draw.uniform(9, 11), 4) for ts in times if draw.random() < share}
              for symbol, share in [(f"S{n}", draw.choice([0.3, 0.7, 1])) for n in range(14)] + [("é", 0.9), ("\U0001F4C8", 0.9), ("Ａ", 0.9)]}
    assert_same_pairs(found(correlate_symbols(market(spark, closes))), expected(closes))


def test_equal_changes_have_no_correlation(spark):
    """A symbol that doubles every minute of every day never varies; one that doubles on
    one day and triples on the next does, as does one whose changes differ very little."""
    def growing(*factors):
        return {day + timedelta(minutes=n): factor ** n for day, factor in zip(DAYS, factors) for n in range(6)}

    times = list(growing(1, 1))
    closes = {"DOUBLE": growing(2, 2), "FLAT": growing(1, 1), "MIXED": growing(2, 3),
              "NEAR": {ts: 1e5 * 2 ** (n % 6) + n % 5 for n, ts in enumerate(times)},
              "OTHER": {ts: 10 + n * n % 7 for n, ts in enumerate(times)}}
    got = found(correlate_symbols(market(spark, closes)))
    assert_same_pairs(got, expected(closes))
    assert {pair for pair, (_, value) in got.items() if value is not None} == {("MIXED", "NEAR"), ("MIXED", "OTHER"), ("NEAR", "OTHER")}


def test_symbols_are_not_joined_minute_by_minute(spark):
    """Such a join has a row for every pair and minute, far more than any market's pairs and minutes together."""
    closes = {symbol: {DAYS[0] + timedelta(minutes=n): 10 + n % 3 for n in range(5)} for symbol in "ABC"}
    plan = correlate_symbols(market(spark, closes))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan.replace("LateralJoin", "")
