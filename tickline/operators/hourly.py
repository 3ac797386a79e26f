"""Hourly monitoring figures per symbol and feed, and the health panels over them.

The figures can be merged: counts and sums add up, times take their maximum.  A
panel over a span of time therefore needs the figures of its whole hours and log
rows only for the hours that the span cuts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.functions import is_loaded
from tickline.operators.monitoring import freshness_bands, seconds_between, success_share

HOUR_KEY = ["hour", "symbol", "data_type"]
_ADDED = ["items", "succeeded", "loaded", "timed", "latency_seconds"]
_LATEST = ["last_success_at", "last_loaded_at"]
FIGURES = [*HOUR_KEY, "items", "succeeded", "loaded", *_LATEST, "timed", "latency_seconds"]


def hourly_figures(log: DataFrame) -> DataFrame:
    """Figures of log rows that are there once."""
    loaded = F.coalesce(is_loaded(), F.lit(False))
    timed = loaded & F.col("requested_at").isNotNull()
    return log.groupBy(F.date_trunc("hour", "ingested_at").alias("hour"), "symbol", "data_type").agg(
        F.count(F.lit(1)).alias("items"), F.count_if("success").alias("succeeded"), F.count_if(loaded).alias("loaded"),
        F.max(F.when(F.col("success"), F.col("ingested_at"))).alias("last_success_at"),
        F.max(F.when(loaded, F.col("ingested_at"))).alias("last_loaded_at"), F.count_if(timed).alias("timed"),
        F.sum(F.when(timed, seconds_between(F.col("ingested_at"), F.col("requested_at")))).alias("latency_seconds"))


def merge_figures(parts: DataFrame) -> DataFrame:
    """One row for each hour, symbol and feed from partial figures."""
    return parts.groupBy(*HOUR_KEY).agg(
        *[F.sum(c).alias(c) for c in _ADDED], *[F.max(c).alias(c) for c in _LATEST]).select(*FIGURES)


def figures_between(figures: DataFrame, log: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Figures of the log rows after ``start`` up to ``end``, whole hours from ``figures``."""
    hour = F.date_trunc("hour", "ingested_at")

    def whole(h):
        return (h > F.lit(start)) & (h + F.expr("interval 1 hour") <= F.lit(end))

    edges = log.where((F.col("ingested_at") > F.lit(start)) & (F.col("ingested_at") <= F.lit(end)) & ~whole(hour))
    return figures.where(whole(F.col("hour"))).unionByName(hourly_figures(edges.dropDuplicates(["request_id", "position"])))


def last_ingestion(figures: DataFrame) -> DataFrame:
    """Time of the last successful fetch and of the last committed load."""
    return figures.agg(*[F.max(c).alias(c) for c in _LATEST])


def data_freshness(figures: DataFrame, log: DataFrame, as_of: datetime) -> DataFrame:
    """Age of every symbol's newest load at ``as_of``, in bands."""
    known = figures_between(figures, log, datetime(1970, 1, 2, tzinfo=as_of.tzinfo), as_of)
    return freshness_bands(known.groupBy("symbol").agg(F.max("last_loaded_at").alias("last_loaded_at")), F.lit(as_of))


def success_rate(figures: DataFrame, log: DataFrame, as_of: datetime, hours: int = 24, by_feed: bool = False) -> DataFrame:
    """Share of requested symbols fetched successfully in the ``hours`` up to ``as_of``."""
    known = figures_between(figures, log, as_of - timedelta(hours=hours), as_of)
    counted = known.groupBy(*["data_type"] * by_feed).agg(
        F.coalesce(F.sum("items"), F.lit(0)).alias("total"), F.coalesce(F.sum("succeeded"), F.lit(0)).alias("succeeded"))
    return success_share(counted.withColumn("failed", F.col("total") - F.col("succeeded")))


# Reference SQL (DuckDB) for the figures.
HOURLY_FIGURES_SQL = """
WITH l AS (
    SELECT *, coalesce(loaded, records_loaded > 0) AS is_loaded FROM (SELECT DISTINCT * FROM ingest_log)
)
SELECT date_trunc('hour', ingested_at) AS "hour", symbol, data_type, count(*) AS items,
       count(*) FILTER (success) AS succeeded, count(*) FILTER (is_loaded) AS loaded,
       max(ingested_at) FILTER (success) AS last_success_at, max(ingested_at) FILTER (is_loaded) AS last_loaded_at,
       count(*) FILTER (is_loaded AND requested_at IS NOT NULL) AS timed,
       sum(epoch_us(ingested_at) - epoch_us(requested_at)) FILTER (is_loaded AND requested_at IS NOT NULL) / 1000000.0 AS latency_seconds
FROM l GROUP BY ALL
"""
