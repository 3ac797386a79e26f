"""Daily OHLCV + VWAP summaries and session open/close.

The day open is the open of the earliest bar and the close the close of the
latest bar, null kept (``min_by``/``max_by``, which do not skip null values).
All aggregates are partial-aggregatable hash aggregates, so each map task
combines its bars before the shuffle: a hot symbol costs one partial row per
task and day, not a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.functions import exact_vwap, weighted_close_units
from tickline.operators.latest import latest_bars
from tickline.operators.staging import DEFAULT_INTERVAL, INTRADAY_BARS_CTE

SUMMARY_COLUMNS = [
    "open_price", "high_price", "low_price", "close_price", "total_volume", "vwap", "record_count",
]


def summarize_days(bars: DataFrame, keys: list[str]) -> DataFrame:
    """One row per (keys, trade_date) over latest-version bars."""
    grouped = bars.groupBy(*keys, F.to_date("ts").alias("trade_date")).agg(
        F.min_by("open_price", "ts").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", "ts").alias("close_price"),
        F.sum("volume").alias("total_volume"),
        F.sum(weighted_close_units()).alias("weighted_units"),
        F.count(F.lit(1)).alias("record_count"),
    )
    return grouped.select(
        *keys,
        "trade_date",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "total_volume",
        exact_vwap("weighted_units", "total_volume").alias("vwap"),
        "record_count",
    )


def daily_summary(raw: DataFrame, interval: str = DEFAULT_INTERVAL) -> DataFrame:
    """Daily summary per (symbol, trade_date) of one bar interval (default 1min)."""
    return summarize_days(latest_bars(raw, [interval]).where(F.col("interval") == interval), ["symbol"])


def daily_summary_intervals(raw: DataFrame) -> DataFrame:
    """Daily summary per (symbol, interval, trade_date); intervals never mix."""
    return summarize_days(latest_bars(raw), ["symbol", "interval"])


def session_open_close(raw: DataFrame, interval: str = DEFAULT_INTERVAL) -> DataFrame:
    """First and last bar time of each symbol's trading day with the open of
    the first bar and the close of the last one, nulls kept."""
    bars = latest_bars(raw, [interval]).where(F.col("interval") == interval)
    return bars.groupBy("symbol", F.to_date("ts").alias("trade_date")).agg(
        F.min("ts").alias("first_bar_ts"),
        F.max("ts").alias("last_bar_ts"),
        F.min_by("open_price", "ts").alias("open_price"),
        F.max_by("close_price", "ts").alias("close_price"),
    )


# Reference SQL (DuckDB) for the summaries.  The VWAP divides an exact integer
# count of 1/10000 units by the volume and rounds once, half up.
def _summary_sql(keys: str, where: str) -> str:
    return "WITH " + INTRADAY_BARS_CTE + f"""
SELECT {keys}, CAST(ts AS DATE) AS trade_date,
       first(open_price ORDER BY ts) AS open_price,
       max(high_price) AS high_price,
       min(low_price) AS low_price,
       first(close_price ORDER BY ts DESC) AS close_price,
       CAST(sum(volume) AS BIGINT) AS total_volume,
       CASE WHEN sum(volume) IS NULL OR sum(volume) = 0 THEN NULL
            ELSE CAST(CAST(
                (CASE WHEN (sum(CASE WHEN close_price IS NOT NULL AND volume IS NOT NULL
                                     THEN CAST(close_price * 10000 AS HUGEINT) * volume END) < 0)
                           <> (sum(volume) < 0) THEN -1 ELSE 1 END)
                * ((2 * abs(sum(CASE WHEN close_price IS NOT NULL AND volume IS NOT NULL
                                     THEN CAST(close_price * 10000 AS HUGEINT) * volume END))
                    + abs(sum(volume))) // (2 * abs(sum(volume))))
            AS DECIMAL(18,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(18,4)) END AS vwap,
       count(*) AS record_count
FROM latest {where}
GROUP BY ALL
"""


DAILY_SUMMARY_SQL = _summary_sql("symbol", """WHERE "interval" = '1min'""")
DAILY_SUMMARY_INTERVALS_SQL = _summary_sql('symbol, "interval"', "")

SESSION_OPEN_CLOSE_SQL = "WITH " + INTRADAY_BARS_CTE + """
SELECT symbol, CAST(ts AS DATE) AS trade_date, min(ts) AS first_bar_ts, max(ts) AS last_bar_ts,
       first(open_price ORDER BY ts) AS open_price, first(close_price ORDER BY ts DESC) AS close_price
FROM latest WHERE "interval" = '1min'
GROUP BY ALL
"""
