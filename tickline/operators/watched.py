"""What is watched compared with what is stored, whatever the spelling of the symbols."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.operators.staging import (
    STG_CRYPTO_DAILY_SQL, STG_INTRADAY_INTERVALS_SQL, STG_OVERVIEW_SQL, crypto_bars, intraday_bars, overview_rows,
)

_SMALL = "abcdefghijklmnopqrstuvwxyz"
OUTER_BLANKS = r"^[ \t\r\n]+|[ \t\r\n]+\z"


def plain_symbol(symbol: str) -> Column:
    """The symbol without outer blanks and with a-z in capitals."""
    return F.translate(F.regexp_replace(symbol, OUTER_BLANKS, ""), _SMALL, _SMALL.upper())


def watchlist_coverage(watchlist: DataFrame, intraday: DataFrame, crypto: DataFrame, overviews: DataFrame) -> DataFrame:
    """One row for each symbol and feed that is watched or stored: its spellings,
    whether it is watched, its documents, how many of them can be used, and when the
    last of those was stored.  Documents are reduced to their ids before rows are moved."""
    usable = {"intraday": (intraday, intraday_bars(intraday).where("ts is not null")),
              "crypto": (crypto, crypto_bars(crypto).where("ts is not null")),
              "overview": (overviews, overview_rows(overviews))}
    stored = [raw.select("id", "symbol", "ingested_at").distinct().join(
        typed.select(F.col("raw_id").alias("id"), F.lit(True).alias("usable")).distinct(), "id", "left").select(
        F.lit(feed).alias("data_type"), "symbol", F.lit(False).alias("watched"), F.lit(1).alias("document"), "usable", "ingested_at")
        for feed, (raw, typed) in usable.items()]
    watched = watchlist.select("data_type", "symbol", F.col("active").alias("watched"), F.lit(0).alias("document"))
    rows = reduce(DataFrame.unionByName, stored).unionByName(watched, allowMissingColumns=True)
    return rows.groupBy(plain_symbol("symbol").alias("_plain"), "data_type").agg(
        F.array_sort(F.collect_set("symbol")).alias("spellings"), F.max("watched").alias("watched"),
        F.sum("document").alias("documents"), F.count_if("usable").alias("usable"),
        F.max(F.when(F.col("usable"), F.col("ingested_at"))).alias("last_usable_at")).withColumnRenamed("_plain", "symbol")


# Reference SQL (DuckDB).
WATCHLIST_COVERAGE_SQL = f"""
WITH good AS (
    SELECT DISTINCT 'intraday' AS data_type, raw_id FROM ({STG_INTRADAY_INTERVALS_SQL}) WHERE ts IS NOT NULL
    UNION ALL SELECT DISTINCT 'crypto', raw_id FROM ({STG_CRYPTO_DAILY_SQL}) WHERE ts IS NOT NULL
    UNION ALL SELECT DISTINCT 'overview', raw_id FROM ({STG_OVERVIEW_SQL})
),
stored AS (
    SELECT DISTINCT 'intraday' AS data_type, id, symbol, ingested_at FROM raw_intraday
    UNION ALL SELECT DISTINCT 'crypto', id, symbol, ingested_at FROM raw_crypto_daily
    UNION ALL SELECT DISTINCT 'overview', id, symbol, ingested_at FROM raw_overview
),
every AS (
    SELECT s.data_type, s.symbol, false AS watched, 1 AS document, g.raw_id IS NOT NULL AS usable, s.ingested_at
    FROM stored s LEFT JOIN good g ON g.data_type = s.data_type AND g.raw_id = s.id
    UNION ALL SELECT data_type, symbol, active, 0, false, NULL FROM watchlist
)
SELECT translate(trim(symbol, ' ' || chr(9) || chr(10) || chr(13)), '{_SMALL}', '{_SMALL.upper()}') AS symbol, data_type,
       list_sort(list_distinct(list(every.symbol))) AS spellings, bool_or(watched) AS watched, sum(document)::BIGINT AS documents,
       count(*) FILTER (usable) AS usable, max(ingested_at) FILTER (usable) AS last_usable_at
FROM every GROUP BY 1, 2
"""
