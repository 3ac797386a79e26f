"""Shrinking the raw price tables without changing any current bar.

Polls overlap, so most stored documents hold only bars that later polls have sent
again.  Such documents can go; documents without any bar, such as notices, stay."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.operators.latest import LATEST_CRYPTO_BARS_SQL, newest_per_key
from tickline.operators.staging import (
    LATEST_BARS_SQL, STG_CRYPTO_DAILY_SQL, STG_INTRADAY_INTERVALS_SQL, crypto_bars, intraday_bars,
)
from tickline.plans.lakehouse import Lakehouse

PRICE_TABLES = {"raw_intraday": (intraday_bars, ["symbol", "interval", "ts"]), "raw_crypto_daily": (crypto_bars, ["symbol", "ts"])}


def current_bars(name: str, raw: DataFrame) -> DataFrame:
    """The newest version of every bar of a price table."""
    typed, key = PRICE_TABLES[name]
    return newest_per_key(typed(raw).where("ts is not null").drop("pos"), key)


def document_use(name: str, raw: DataFrame) -> DataFrame:
    """(id, copies, bars, current_bars, removable) of every stored document."""
    typed, _ = PRICE_TABLES[name]
    bars = typed(raw).where("ts is not null").select("raw_id", "pos").distinct().groupBy(F.col("raw_id").alias("id")).agg(
        F.count("*").alias("bars"))
    current = current_bars(name, raw).groupBy(F.col("raw_id").alias("id")).agg(F.count("*").alias("current_bars"))
    counts = raw.groupBy("id").agg(F.count("*").alias("copies")).join(bars, "id", "left").join(current, "id", "left").na.fill(0)
    return counts.withColumn("removable", (F.col("bars") > 0) & (F.col("current_bars") == 0))


def compact_bronze(lake: Lakehouse, raw_intraday: DataFrame, raw_crypto_daily: DataFrame) -> DataFrame:
    """Write ``compacted_<table>`` beside both price tables and report what each stored
    document is used for.  Fails, before anything is reported, if a current bar
    over the compacted table differs from the original one."""
    reports = []
    for name, raw in (("raw_intraday", raw_intraday), ("raw_crypto_daily", raw_crypto_daily)):
        use = document_use(name, raw).checkpoint()
        path = lake.path(f"compacted_{name}")
        raw.join(use.where("removable").select("id"), "id", "left_anti").dropDuplicates(["id"]).select(raw.columns).write.mode(
            "overwrite").parquet(path)
        before, after = current_bars(name, raw), current_bars(name, lake.spark.read.schema(raw.schema).parquet(path))
        differing = before.withColumn("_side", F.lit(1)).unionByName(after.withColumn("_side", F.lit(-1))).groupBy(before.columns).agg(
            F.sum("_side").alias("_side")).where("_side <> 0")
        if not differing.isEmpty():
            raise RuntimeError(f"compacting {name} would change current bars; {path} must not be used")
        reports.append(use.select(F.lit(name).alias("table_name"), "id", "copies", "bars", "current_bars", "removable"))
    return reduce(DataFrame.unionByName, reports)


def _use_sql(table: str, staged: str, latest: str) -> str:
    return f"""
SELECT '{table}' AS table_name, r.id, r.copies, coalesce(b.n, 0) AS bars, coalesce(c.n, 0) AS current_bars,
       coalesce(b.n, 0) > 0 AND coalesce(c.n, 0) = 0 AS removable
FROM (SELECT id, count(*) AS copies FROM {table} GROUP BY id) r
LEFT JOIN (SELECT raw_id, count(*) AS n FROM ({staged}) WHERE ts IS NOT NULL GROUP BY raw_id) b ON b.raw_id = r.id
LEFT JOIN (SELECT raw_id, count(*) AS n FROM ({latest}) GROUP BY raw_id) c ON c.raw_id = r.id"""


# Reference SQL (DuckDB) for the report.
COMPACT_BRONZE_SQL = (_use_sql("raw_intraday", STG_INTRADAY_INTERVALS_SQL, LATEST_BARS_SQL) + "\nUNION ALL"
                      + _use_sql("raw_crypto_daily", STG_CRYPTO_DAILY_SQL, LATEST_CRYPTO_BARS_SQL))
