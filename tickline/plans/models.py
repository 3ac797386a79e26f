"""Model builds: the full refresh of the daily summary and the incremental
merges of the bar table and the summary.

The bar table keeps versions of (symbol, interval, ts) bars, partitioned by
trade_date.  A merge only appends the new versions, so a poll writes no more than
its own bars; readers take the newest version of each bar, and ``compact_bars``
removes the others from time to time.  Merging the same rows again changes no bar.
The summary is rewritten for the trade dates that new rows touch.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.operators.latest import latest_bars, newest_bars, newest_per_key
from tickline.operators.quality import staged_not_null
from tickline.operators.staging import BAR_COLUMNS, DEFAULT_INTERVAL, intraday_bars, stage_intraday
from tickline.operators.summary import summarize_days
from tickline.plans.lakehouse import Lakehouse
from tickline.session import checkpoint_root

BARS = "bar_versions"
SUMMARY_COLUMNS = ["symbol", "trade_date", "open_price", "high_price", "low_price", "close_price",
                   "total_volume", "vwap", "record_count"]


@dataclass
class RefreshResult:
    summary: DataFrame  # the rebuilt summary table
    not_null: DataFrame  # not-null tests on the staged bars


def refresh_models(lake: Lakehouse, raw_intraday: DataFrame, interval: str = DEFAULT_INTERVAL) -> RefreshResult:
    """Create the layers if missing, define staging as a view over the raw
    documents, rebuild the summary table in full (every partition replaced)
    and store the not-null tests of the staged bars in ``model_tests``.  Each
    document is parsed once; the typed bars are kept until both are written."""
    lake.create_layers()
    stage_intraday(raw_intraday, [interval]).createOrReplaceTempView("stg_intraday")
    bars = intraday_bars(raw_intraday, [interval]).persist(StorageLevel.MEMORY_AND_DISK)
    summary = summarize_days(newest_bars(bars), ["symbol"])
    (summary.select(*SUMMARY_COLUMNS).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("trade_date").parquet(lake.path("fct_market_summary")))
    lake.publish("fct_market_summary")
    tests = staged_not_null(bars).withColumn("tested_at", F.current_timestamp())
    tests.write.mode("overwrite").parquet(lake.path("model_tests"))
    bars.unpersist()
    return RefreshResult(summary=read_summary(lake), not_null=lake.spark.read.parquet(lake.path("model_tests")))


def read_summary(lake: Lakehouse) -> DataFrame:
    return lake.read("fct_market_summary").select(*SUMMARY_COLUMNS)


def current_bars(lake: Lakehouse, dates: list[date] | None = None) -> DataFrame:
    """The newest version of every stored bar with its trade_date, reading only the
    partitions of ``dates`` if given."""
    versions = lake.read(BARS)
    if dates is not None:
        versions = versions.where(F.col("trade_date").isin(dates))
    return newest_per_key(versions, ["trade_date", "symbol", "interval", "ts"])


def read_bars(lake: Lakehouse) -> DataFrame:
    return current_bars(lake).select(*BAR_COLUMNS)


def _few_files(bars: DataFrame) -> DataFrame:
    """``bars`` gathered by trade_date before a write: a day goes to few tasks, and to
    more than one only if it is large, instead of one file for each task and day."""
    return bars.hint("rebalance", "trade_date")


def merge_bars(lake: Lakehouse, new_raw: DataFrame) -> list[date]:
    """Add the bars of newly stored documents to the bar table; an incoming
    version replaces a stored one only when its (ingested_at, raw_id) is
    greater.  Stored files stay as they are.  Returns the touched trade dates.

    The touched dates are collected to the driver: one value per calendar day,
    so their number is bounded by the span of the data, not its size."""
    incoming = latest_bars(new_raw).withColumn("trade_date", F.to_date("ts")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        touched = sorted(r[0] for r in incoming.select("trade_date").distinct().collect())
        if not touched:
            return []
        lake.append(_few_files(incoming), BARS)
        lake.publish(BARS, touched)
    finally:
        incoming.unpersist()
    return touched


def compact_bars(lake: Lakehouse, small_files: int = 48, small_bytes: int = 32 * 2**20) -> list[date]:
    """Rewrite the trade dates that hold more than ``small_files`` files below
    ``small_bytes`` with only the newest version of each bar, and return them.

    No merge may run at the same time.  The bars to keep are checkpointed before their
    partitions are replaced."""
    if not lake.exists(BARS):
        return []
    checkpoint_root(lake.spark)
    files = lake.read(BARS).select("trade_date", "_metadata.file_name", "_metadata.file_size").distinct()
    crowded = files.where(F.col("file_size") < small_bytes).groupBy("trade_date").count().where(F.col("count") > small_files)
    dates = sorted(r["trade_date"] for r in crowded.collect())
    if dates:
        lake.overwrite_partitions(_few_files(current_bars(lake, dates).checkpoint()), BARS)
        lake.publish(BARS, dates)
    return dates


def merge_summary(lake: Lakehouse, touched: list[date], interval: str = DEFAULT_INTERVAL) -> None:
    """Recompute the summary of the touched trade dates from all their stored bars."""
    if not touched:
        return
    bars = current_bars(lake, touched).where(F.col("interval") == interval)
    lake.overwrite_partitions(summarize_days(bars, ["symbol"]).select(*SUMMARY_COLUMNS), "fct_market_summary")
    lake.publish("fct_market_summary", touched)


def upsert(lake: Lakehouse, new_raw: DataFrame, interval: str = DEFAULT_INTERVAL) -> list[date]:
    """Merge new documents into the bar table, then refresh the touched days of
    the summary.  Returns the touched trade dates."""
    touched = merge_bars(lake, new_raw)
    merge_summary(lake, touched, interval)
    return touched


def initial_build(lake: Lakehouse, raw: DataFrame, interval: str = DEFAULT_INTERVAL) -> None:
    """Build the bar table and the summary from scratch from ``raw``."""
    bars = latest_bars(raw).withColumn("trade_date", F.to_date("ts"))
    _few_files(bars).write.mode("overwrite").partitionBy("trade_date").parquet(lake.path(BARS))
    summary = summarize_days(read_bars(lake).where(F.col("interval") == interval), ["symbol"])
    summary.select(*SUMMARY_COLUMNS).write.mode("overwrite").partitionBy("trade_date").parquet(
        lake.path("fct_market_summary")
    )
    lake.publish(BARS)
    lake.publish("fct_market_summary")
