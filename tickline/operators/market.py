"""Market views that go beyond one trading day: coin periods and company snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.operators.latest import LATEST_CRYPTO_BARS_SQL, LATEST_OVERVIEW_SQL, latest_crypto_bars, latest_overview
from tickline.operators.summary import DAILY_SUMMARY_SQL, daily_summary

TRAILING_DAYS = 30


def crypto_daily_summary(raw: DataFrame) -> DataFrame:
    """Open, high, low, close, volume and VWAP of every coin by calendar month and
    over the 30 days up to each bar.  Newest bar versions only, so another poll of a
    coin adds no volume.  A coin has one bar a day, which bounds its window."""
    bars = latest_crypto_bars(raw).withColumn("day", F.to_date("ts")).withColumn("number", F.unix_date("day"))
    worth = F.col("close_usd") * F.col("volume")
    vwap = F.when(F.col("total_volume") != 0, F.col("worth") / F.col("total_volume")).alias("vwap_usd")
    columns = ["symbol", "period", "period_start", "period_end", "open_usd", "high_usd", "low_usd", "close_usd",
               "total_volume", vwap, "record_count"]
    measures = {"high_usd": F.max("high_usd"), "low_usd": F.min("low_usd"), "total_volume": F.sum("volume"),
                "worth": F.sum(worth), "record_count": F.count(F.lit(1))}
    months = bars.groupBy("symbol", F.trunc("day", "month").alias("period_start")).agg(
        F.min_by("open_usd", "day").alias("open_usd"), F.max_by("close_usd", "day").alias("close_usd"),
        *[measure.alias(name) for name, measure in measures.items()],
    ).withColumns({"period": F.lit("month"), "period_end": F.last_day("period_start")})
    recent = Window.partitionBy("symbol").orderBy("number").rangeBetween(1 - TRAILING_DAYS, 0)
    trailing = bars.select(
        "symbol", F.lit(f"trailing_{TRAILING_DAYS}d").alias("period"), "close_usd",
        F.date_sub("day", TRAILING_DAYS - 1).alias("period_start"), F.col("day").alias("period_end"),
        F.first("open_usd").over(recent).alias("open_usd"),
        *[measure.over(recent).alias(name) for name, measure in measures.items()])
    return months.select(*columns).unionByName(trailing.select(*columns))


def market_snapshot(overviews: DataFrame, intraday: DataFrame) -> DataFrame:
    """Newest fundamentals of each company with its latest trading day, the change
    from the trading day before, and the place of the price in the 52-week range
    (below 0 or above 1 outside it)."""
    newest_first = Window.partitionBy("symbol").orderBy(F.col("trade_date").desc())
    days = (daily_summary(intraday)
            .withColumn("previous_close", F.lead("close_price").over(newest_first))
            .withColumn("_rank", F.row_number().over(newest_first)).where("_rank = 1")
            .select("symbol", "trade_date", "close_price", "total_volume", "previous_close"))
    close, previous = F.col("close_price").cast("double"), F.col("previous_close").cast("double")
    low, high = F.col("fifty_two_week_low"), F.col("fifty_two_week_high")
    return latest_overview(overviews).join(days, "symbol", "left").select(
        "symbol", "name", "sector", "market_cap", "pe_ratio", "trade_date", "close_price", "total_volume",
        "previous_close",
        F.when(previous != 0, 100 * (close - previous) / previous).alias("change_pct"),
        F.when(high != low, (close - low) / (high - low)).alias("range_position"))


# Reference SQL (DuckDB).
CRYPTO_DAILY_SUMMARY_SQL = f"""
WITH bars AS (SELECT *, CAST(ts AS DATE) AS day FROM ({LATEST_CRYPTO_BARS_SQL})),
periods AS (
    SELECT DISTINCT symbol, 'month' AS period, CAST(date_trunc('month', day) AS DATE) AS period_start,
           last_day(day) AS period_end FROM bars
    UNION ALL
    SELECT symbol, 'trailing_30d', day - 29, day FROM bars
)
SELECT p.symbol, period, period_start, period_end,
       first(open_usd ORDER BY day) AS open_usd, max(high_usd) AS high_usd, min(low_usd) AS low_usd,
       first(close_usd ORDER BY day DESC) AS close_usd, sum(volume) AS total_volume,
       CASE WHEN sum(volume) <> 0 THEN sum(close_usd * volume) / sum(volume) END AS vwap_usd,
       count(*) AS record_count
FROM periods p JOIN bars b ON b.symbol = p.symbol AND b.day BETWEEN period_start AND period_end
GROUP BY ALL
"""

MARKET_SNAPSHOT_SQL = f"""
WITH days AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS n FROM ({DAILY_SUMMARY_SQL})
)
SELECT o.symbol, o.name, o.sector, o.market_cap, o.pe_ratio, d.trade_date, d.close_price, d.total_volume,
       p.close_price AS previous_close,
       CASE WHEN p.close_price <> 0 THEN 100 * (CAST(d.close_price AS DOUBLE) - CAST(p.close_price AS DOUBLE))
                                         / CAST(p.close_price AS DOUBLE) END AS change_pct,
       CASE WHEN fifty_two_week_high <> fifty_two_week_low
            THEN (CAST(d.close_price AS DOUBLE) - fifty_two_week_low)
                 / (fifty_two_week_high - fifty_two_week_low) END AS range_position
FROM ({LATEST_OVERVIEW_SQL}) o
LEFT JOIN days d ON d.symbol = o.symbol AND d.n = 1
LEFT JOIN days p ON p.symbol = o.symbol AND p.n = 2
"""
