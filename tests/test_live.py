"""Pacing and retries of the live transport with a fake clock and a fake
transport (no network).  Responses are made up for the test."""

from __future__ import annotations

import http.client
import urllib.parse

import pytest


class FakeClock:
    def __init__(self):
        self.now = 0.0
        self.slept = []

    def clock(self):
        return self.now

    def sleep(self, seconds):
        self.slept.append(seconds)
        self.now += seconds


def request(position, feed="overview"):
    return {"request_id": 9, "position": position, "symbol": "ZQX", "data_type": feed, "interval": None}


@pytest.mark.parametrize("condition, calls", [
    ("symbol = 'ZQX'", [("intraday", "ZQX", 0), ("overview", "ZQX", 3)]),
    ("data_type = 'crypto' AND attempt = 1", [("crypto", "QCN", 2)]),
    ("symbol IN ('ZQY', 'QCN') AND interval IS NULL", [("crypto", "QCN", 2)]),
    ("interval = '1min' AND position > 0", [("intraday", "ZQX", 0), ("intraday", "ZQY", 1)]),
    ("symbol = 'ZQX' OR http_status = 200", [("intraday", "ZQX", 0), ("intraday", "ZQY", 1), ("crypto", "QCN", 2), ("overview", "ZQX", 3)]),
    ("symbol = 'none such'", []),
])
def test_conditions_on_calls_spare_the_others(spark, tmp_path, condition, calls):
    """The source makes the calls that a condition leaves; the rows equal those of a filter afterwards."""
    from tickline.sources.quote_service import QuoteServiceDataSource, QuoteServiceReader, register

    # address, key and answers are made up for the test
    options = {"base_url": "http://127.0.0.1:1/query", "apikey": "MADEUPKEY", "intraday": "ZQX,ZQY", "crypto": "QCN",
               "overview": "ZQX", "quota": "1000", "period_seconds": "1", "base_delay": "0", "max_attempts": "2"}
    made = str(tmp_path)

    class NotedReader(QuoteServiceReader):
        def read(self, partition):
            for call in partition.value:
                open(f"{made}/{call['data_type']}-{call['symbol']}-{call['position']}", "w").close()
            yield from super().read(partition)

    class NotedCalls(QuoteServiceDataSource):
        @classmethod
        def name(cls):
            return "noted_quote_service"

        def reader(self, schema):
            return NotedReader(dict(self.options))

    register(spark)
    spark.dataSource.register(NotedCalls)
    load = spark.read.format("noted_quote_service").options(**options).load
    columns = ["data_type", "symbol", "interval", "position", "attempt"]
    rows = load().where(condition).select(columns).collect()
    assert sorted(f.name for f in tmp_path.iterdir()) == sorted("-".join(map(str, call)) for call in calls)
    everything = spark.createDataFrame(load().collect(), load().schema)
    assert sorted(map(str, rows)) == sorted(map(str, everything.where(condition).select(columns).collect()))
