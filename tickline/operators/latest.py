"""Newest stored version per key.

Every poll re-sends overlapping bars and the still-forming bar is revised by
later polls, so the same bar is stored many times.  The newest version is the
row from the document with the greatest ``ingested_at`` (ties: greater
``raw_id``).  ``row_number() == 1`` plans as a ``WindowGroupLimit``: each map
task keeps only its newest copy per key before the shuffle, so the exchange
carries roughly one row per key and task instead of every poll's copy.  The
keys include the bar time, so a hot symbol spreads over many partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.operators.staging import (
    BAR_COLUMNS,
    CRYPTO_BARS_CTE,
    OVERVIEW_CTE,
    crypto_bars,
    intraday_bars,
    overview_rows,
)


def newest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the row with the greatest (ingested_at, raw_id) for every key."""
    order = Window.partitionBy(*keys).orderBy(F.col("ingested_at").desc(), F.col("raw_id").desc())
    return rows.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") == 1).drop("_rank")


def latest_bars(raw: DataFrame, intervals: list[str] | None = None) -> DataFrame:
    """Newest version of every (symbol, interval, ts) bar.  Stored copies of a
    document need no separate de-duplication: they tie on every column."""
    return newest_bars(intraday_bars(raw, intervals))


def newest_bars(bars: DataFrame) -> DataFrame:
    """The same for bars that are typed already."""
    return newest_per_key(bars.where(F.col("ts").isNotNull()), ["symbol", "interval", "ts"]).select(*BAR_COLUMNS)


def latest_crypto_bars(raw: DataFrame) -> DataFrame:
    """Newest version of every (symbol, ts) daily crypto bar.  Every poll re-sends
    the whole history, so the partial top-1 before the shuffle matters most here."""
    bars = crypto_bars(raw).where(F.col("ts").isNotNull()).drop("pos")
    return newest_per_key(bars, ["symbol", "ts"])


def latest_overview(raw: DataFrame) -> DataFrame:
    """Newest fundamentals snapshot per symbol, null fields included."""
    cols = ["symbol", "raw_id", "name", "exchange", "sector", "industry", "market_cap", "pe_ratio",
            "eps", "dividend_yield", "fifty_two_week_high", "fifty_two_week_low", "ingested_at"]
    return newest_per_key(overview_rows(raw), ["symbol"]).select(*cols)


# Reference SQL (DuckDB) for the newest-version queries; see staging for the CTEs.

LATEST_CRYPTO_BARS_SQL = "WITH " + CRYPTO_BARS_CTE + """
SELECT raw_id, symbol, ts, open_usd, high_usd, low_usd, close_usd, volume, market_cap_usd, ingested_at
FROM crypto WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY ingested_at DESC, raw_id DESC) = 1
"""

LATEST_OVERVIEW_SQL = "WITH " + OVERVIEW_CTE + """
SELECT symbol, raw_id, name, exchange, sector, industry, market_cap, pe_ratio, eps, dividend_yield,
       fifty_two_week_high, fifty_two_week_low, ingested_at
FROM overview
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ingested_at DESC, raw_id DESC) = 1
"""
