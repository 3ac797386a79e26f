"""Builders of small stored tables for hand-computed cases; the quote documents and
symbols they produce are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from tickline import schemas


def utc(*args) -> datetime:
    return datetime(*args, tzinfo=timezone.utc)


def intraday_doc(bars: dict, interval: str = "1min", symbol: str = "AAA") -> str:
    """A quote document; ``bars`` maps bar time text to a dict of field values."""
    return json.dumps({
        "Meta Data": {"1. Information": "Intraday bars", "2. Symbol": symbol},
        f"Time Series ({interval})": bars,
    })


def bar(o, h, low, c, v) -> dict:
    def text(x):
        return None if x is None else str(x)
    return {"1. open": text(o), "2. high": text(h), "3. low": text(low), "4. close": text(c), "5. volume": text(v)}


def raw_intraday(spark: SparkSession, rows: list[tuple]):
    """rows: (id, symbol, interval, raw_data, ingested_at)."""
    return spark.createDataFrame(rows, schemas.RAW_INTRADAY)


def log_rows(spark: SparkSession, rows: list[dict]):
    full = []
    for r in rows:
        base = {f.name: None for f in schemas.INGEST_LOG.fields}
        base.update(r)
        full.append(tuple(base[f.name] for f in schemas.INGEST_LOG.fields))
    return spark.createDataFrame(full, schemas.INGEST_LOG)
