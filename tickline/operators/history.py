"""What was known when: all versions of the bars, and sectors by what was known before each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.operators.staging import (
    BAR_COLUMNS, STG_INTRADAY_INTERVALS_SQL, STG_OVERVIEW_SQL, intraday_bars, overview_rows,
)
from tickline.operators.summary import DAILY_SUMMARY_SQL, daily_summary

BAR_KEY = ["symbol", "interval", "ts"]
BAR_VALUES = [c for c in BAR_COLUMNS if c not in ("raw_id", "ingested_at", *BAR_KEY)]


def bar_history(raw: DataFrame) -> DataFrame:
    """Every version of every bar with the time in which it was the newest known.

    Polls that repeat the values of the one before add no version.  The versions valid
    at an instant are the newest bars of the documents stored by then.  Copies of a poll
    are combined before rows are moved, and a window holds the polls of one bar only."""
    polls = intraday_bars(raw).where("ts is not null").groupBy(*BAR_KEY, "ingested_at").agg(
        F.max(F.struct("raw_id", *BAR_VALUES)).alias("poll"))
    order = Window.partitionBy(*BAR_KEY).orderBy("ingested_at")
    values = F.struct(*[f"poll.{c}" for c in BAR_VALUES])
    changes = polls.withColumn("_same", values.eqNullSafe(F.lag(values).over(order))).where("not _same")
    return changes.select(
        *BAR_KEY, F.row_number().over(order).cast("bigint").alias("version"), "poll.raw_id", *[f"poll.{c}" for c in BAR_VALUES],
        F.col("ingested_at").alias("valid_from"), F.lead("ingested_at").over(order).alias("valid_to"))


def sector_performance(intraday: DataFrame, overviews: DataFrame) -> DataFrame:
    """Companies, risers and fallers of every sector and trading day, and the change
    in percent weighted by market value.

    Sector and market value are those of the newest snapshot before the day.  Snapshots
    are first reduced to one for each symbol and day, which bounds the window of a
    symbol by the number of days."""
    of_symbol = Window.partitionBy("symbol").orderBy("trade_date")
    previous = F.lag("close_price").over(of_symbol)
    change = F.when(previous != 0, 100 * (F.col("close_price") - previous).cast("double") / previous.cast("double"))
    days = daily_summary(intraday).select("symbol", "trade_date", change.alias("change"), F.lit(1).alias("_day"))
    known = overview_rows(overviews).groupBy("symbol", F.date_add(F.to_date("ingested_at"), 1).alias("trade_date")).agg(
        F.max(F.struct("ingested_at", "raw_id", "sector", "market_cap")).alias("_known"))
    so_far = Window.partitionBy("symbol").orderBy("trade_date", "_day")
    placed = days.unionByName(known.withColumn("_day", F.lit(0)), allowMissingColumns=True).withColumn(
        "_known", F.last("_known", ignorenulls=True).over(so_far)).where("_day = 1")
    worth = F.when(F.col("change").isNotNull() & (F.col("_known.market_cap") > 0), F.col("_known.market_cap"))
    return placed.groupBy(F.col("_known.sector").alias("sector"), "trade_date").agg(
        F.count(F.lit(1)).alias("companies"), F.count_if(F.col("change") > 0).alias("rising"),
        F.count_if(F.col("change") < 0).alias("falling"), (F.sum(F.col("change") * worth) / F.sum(worth)).alias("change_pct"))


# Reference SQL (DuckDB).
BAR_HISTORY_SQL = f"""
WITH staged AS ({STG_INTRADAY_INTERVALS_SQL}),
polls AS (
    SELECT * FROM staged WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, "interval", ts, ingested_at ORDER BY raw_id DESC) = 1
),
changes AS (
    SELECT * FROM polls
    WINDOW w AS (PARTITION BY symbol, "interval", ts ORDER BY ingested_at)
    QUALIFY lag(raw_id) OVER w IS NULL OR open_price IS DISTINCT FROM lag(open_price) OVER w
        OR high_price IS DISTINCT FROM lag(high_price) OVER w OR low_price IS DISTINCT FROM lag(low_price) OVER w
        OR close_price IS DISTINCT FROM lag(close_price) OVER w OR volume IS DISTINCT FROM lag(volume) OVER w
)
SELECT symbol, "interval", ts, row_number() OVER w AS version, raw_id, open_price, high_price, low_price, close_price, volume,
       ingested_at AS valid_from, lead(ingested_at) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY symbol, "interval", ts ORDER BY ingested_at)
"""

SECTOR_PERFORMANCE_SQL = f"""
WITH days AS ({DAILY_SUMMARY_SQL}), overviews AS ({STG_OVERVIEW_SQL}),
changes AS (
    SELECT symbol, trade_date, lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous,
           CASE WHEN previous <> 0 THEN 100 * CAST(close_price - previous AS DOUBLE) / CAST(previous AS DOUBLE) END AS change
    FROM days
),
placed AS (
    SELECT c.*, o.sector, o.market_cap FROM changes c
    LEFT JOIN overviews o ON o.symbol = c.symbol AND o.ingested_at < CAST(c.trade_date AS TIMESTAMP) AT TIME ZONE 'UTC'
    QUALIFY row_number() OVER (PARTITION BY c.symbol, c.trade_date ORDER BY o.ingested_at DESC NULLS LAST, o.raw_id DESC) = 1
)
SELECT sector, trade_date, count(*) AS companies, count(*) FILTER (change > 0) AS rising, count(*) FILTER (change < 0) AS falling,
       sum(change * market_cap) FILTER (market_cap > 0) / sum(market_cap) FILTER (market_cap > 0 AND change IS NOT NULL) AS change_pct
FROM placed GROUP BY ALL
"""
